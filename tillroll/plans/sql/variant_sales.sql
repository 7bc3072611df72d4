-- Sold lines of kept orders (status NULL or not refunded or voided) with catalogue attributes; a line without
-- its own COGS gets line total / order subtotal x reconciled order COGS, rounded half up once to 4 places.
-- uses: orders_ingest, cogs_reconciliation, line_items_ingest, catalogue_sync
WITH o AS (
  SELECT o.order_id, o.created_at AS order_created_at, o.financial_status, o.subtotal_gbp, c.cogs_gbp,
    o.shipping_country_code
  FROM orders_ingest o JOIN cogs_reconciliation c USING (order_id)
  WHERE o.financial_status IS NULL OR o.financial_status NOT IN ('refunded', 'voided')
), j AS (
  SELECT l.*, o.order_created_at, o.financial_status, o.subtotal_gbp, o.shipping_country_code,
    c.product_handle, c.product_type, c.product_created_at, c.active,
    CAST(CAST(l.line_total_gbp AS DECIMAL(38,8)) * o.cogs_gbp * 100000000 AS HUGEINT) AS n,
    CAST(CAST(o.subtotal_gbp AS DECIMAL(38,8)) * 100000000 AS HUGEINT) AS d
  FROM line_items_ingest l JOIN o USING (order_id)
  LEFT JOIN catalogue_sync c
    ON c.product_id = l.product_id AND c.variant_id = l.variant_id AND c.brand_id = l.brand_id
), k AS (
  SELECT *, coalesce(line_cogs_gbp, CASE WHEN d <> 0 THEN
      CAST(sign(n) * sign(d) * ((abs(n) * 20000 + abs(d)) // (2 * abs(d))) * 0.0001 AS DECIMAL(18,4)) END)
    AS cogs
  FROM j
)
SELECT line_item_id, order_id, brand_id, order_created_at, financial_status, product_id, variant_id,
  product_handle, product_title, variant_title, product_type, product_created_at,
  active AS variant_active, quantity, unit_price_gbp, line_total_gbp, CAST(cogs AS DECIMAL(18,4)) AS line_cogs_gbp,
  CAST(line_total_gbp - coalesce(cogs, 0) AS DECIMAL(18,4)) AS line_gross_profit_gbp, shipping_country_code
FROM k
