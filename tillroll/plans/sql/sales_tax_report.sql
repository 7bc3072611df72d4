-- Tax on sales by quarter of the sale, less the refunds' share of it by quarter of the refund.
-- uses: orders_ingest, refund_extraction
WITH o AS (
  SELECT o.*, coalesce(nullif(upper(trim(shipping_country_code)), ''), 'unknown') AS country_code, coalesce(total_tax_gbp, 0)::DOUBLE AS t, r.refund_amount_gbp::DOUBLE AS refund,
    r.refunded_at FROM orders_ingest o JOIN refund_extraction r USING (order_id) WHERE financial_status <> 'voided'
), x AS (
  SELECT brand_id, date_trunc('quarter', created_at AT TIME ZONE 'UTC' AT TIME ZONE 'Europe/London')::DATE AS quarter, country_code, 1 AS orders, revenue_gbp::DOUBLE AS gross, t AS tax, 0 AS refunds, 0 AS back FROM o
  UNION ALL
  SELECT brand_id, date_trunc('quarter', coalesce(refunded_at, created_at AT TIME ZONE 'UTC') AT TIME ZONE 'Europe/London')::DATE, country_code, 0, 0, 0, refund,
    CASE WHEN revenue_gbp <> 0 THEN least(t, t * refund / revenue_gbp::DOUBLE) ELSE 0 END FROM o WHERE refund <> 0
)
SELECT brand_id, quarter, country_code, sum(orders) AS orders, round(sum(gross), 2) AS gross_sales, round(sum(tax), 2) AS tax, round(sum(refunds), 2) AS refunds, round(sum(back), 2) AS tax_refunded,
  round(sum(gross - tax - refunds + back), 2) AS net_sales, round(sum(tax - back), 2) AS tax_due FROM x GROUP BY ALL
