-- cogs_by_region with the mean cost parts of orders that have priced provider orders.
-- uses: cogs_by_region, orders_ingest, cogs_reconciliation, fulfilment_ingest
WITH p AS (
  SELECT o.order_id, sum(products_price) AS product, sum(shipping_price) AS shipping, sum(vat_amount) AS vat
  FROM orders_ingest o JOIN fulfilment_ingest f ON CASE WHEN f.provider = 'gelato'
    THEN nullif(regexp_replace(f.order_reference, '[^0-9]', '', 'g'), '') = nullif(regexp_replace(o.order_name, '[^0-9]', '', 'g'), '') ELSE f.order_reference = o.order_name END
  WHERE NOT f.is_cancelled AND f.cogs_gbp_incl_vat > 0 GROUP BY ALL
), r AS (
  SELECT CAST(date_trunc('month', created_at AT TIME ZONE 'UTC' AT TIME ZONE 'Europe/London') AS DATE) AS month,
    CASE WHEN upper(shipping_country_code) = 'GB' THEN 'UK' WHEN upper(shipping_country_code) = 'US' THEN 'USA'
      WHEN upper(shipping_country_code) IN ('AT', 'BE', 'BG', 'HR', 'CY', 'CZ', 'DK', 'EE', 'FI', 'FR', 'DE', 'GR', 'HU', 'IE', 'IT', 'LV', 'LT', 'LU', 'MT', 'NL', 'PL', 'PT', 'RO', 'SK', 'SI', 'ES', 'SE')
      THEN 'EU27' ELSE 'ROW' END AS region, count(*) AS n, avg(product::DOUBLE) AS product, avg(shipping::DOUBLE) AS shipping, avg(vat::DOUBLE) AS vat
  FROM orders_ingest JOIN cogs_reconciliation c USING (order_id) JOIN p USING (order_id)
  WHERE financial_status NOT IN ('voided', 'refunded') AND c.cogs_status = 'final' GROUP BY ALL
)
SELECT month, region, orders, revenue, cogs, cogs_pct, coalesce(n, 0) AS priced_orders, round(product + 1e-7, 2) AS avg_product_cost, round(shipping + 1e-7, 2) AS avg_shipping_cost, round(vat + 1e-7, 2) AS avg_vat
FROM cogs_by_region LEFT JOIN r USING (month, region)
