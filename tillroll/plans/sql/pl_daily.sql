-- Profit and loss of the 30 London days before the report's; fresh orders with COGS of exactly 0 are estimated.
-- uses: orders_ingest, reconciled_orders, ad_insights_ingest
WITH clock AS (SELECT CAST(max(created_at) AT TIME ZONE 'UTC' AS TIMESTAMP) AS as_of FROM shop_orders), o AS (
  SELECT (o.created_at AT TIME ZONE 'UTC' AT TIME ZONE 'Europe/London')::DATE AS day, o.line_items_count, r.*, (as_of AT TIME ZONE 'UTC' AT TIME ZONE 'Europe/London')::DATE AS today
  FROM orders_ingest o JOIN reconciled_orders r USING (order_id) CROSS JOIN clock
), a AS (SELECT date AS day, sum(spend_gbp) AS spend FROM ad_insights_ingest GROUP BY ALL),
d AS (
  SELECT day, count(*) AS orders, sum(line_items_count) AS items, sum(revenue_gbp) AS revenue, avg(revenue_gbp::DOUBLE) AS aov,
    coalesce(sum(CASE WHEN cogs_gbp = 0 AND day >= today - 1 THEN revenue_gbp::DOUBLE * 0.421 ELSE cogs_gbp::DOUBLE END), 0) AS cogs, sum(total_payment_fees) AS fees,
    coalesce(sum(refund_amount_gbp) FILTER (WHERE financial_status IN ('refunded', 'partially_refunded')), 0) AS refunds
  FROM o WHERE day BETWEEN today - 30 AND today - 1 GROUP BY day
)
SELECT day, orders, items, round(revenue, 2) AS revenue, round(aov, 2) AS aov, round(cogs, 2) AS cogs, round(fees, 2) AS fees, round(coalesce(spend, 0), 2) AS ad_spend, round(refunds, 2) AS refunds,
  CASE WHEN spend > 0 THEN round(revenue::DOUBLE / spend::DOUBLE, 2) END AS mer, round(revenue::DOUBLE - cogs - coalesce(spend, 0)::DOUBLE - fees::DOUBLE, 2) AS operating_profit
FROM d LEFT JOIN a USING (day)
