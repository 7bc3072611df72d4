-- Customers by the London month of their first kept order, and what they order each month since, up to the newest landed order.
-- uses: orders_ingest
WITH o AS (
  SELECT brand_id, customer_id, date_trunc('month', created_at AT TIME ZONE 'UTC' AT TIME ZONE 'Europe/London')::DATE AS month, coalesce(revenue_gbp, 0) AS revenue
  FROM orders_ingest WHERE financial_status NOT IN ('voided', 'refunded') AND customer_id IS NOT NULL
), f AS (
  SELECT *, min(month) OVER (PARTITION BY brand_id, customer_id) AS cohort_month FROM o
), s AS (
  SELECT brand_id, cohort_month, count(DISTINCT customer_id) AS cohort_size FROM f GROUP BY ALL
), g AS (
  SELECT s.*, unnest(range(0, 1 + date_diff('month', cohort_month, ((SELECT max(created_at) FROM shop_orders) AT TIME ZONE 'Europe/London')::DATE)))::INTEGER AS months_since FROM s
), c AS (
  SELECT brand_id, cohort_month, date_diff('month', cohort_month, month) AS months_since, count(DISTINCT customer_id) AS customers, count(*) AS orders, sum(revenue) AS revenue
  FROM f GROUP BY ALL
)
SELECT brand_id, cohort_month, months_since, cohort_size, coalesce(customers, 0) AS customers, coalesce(orders, 0) AS orders, coalesce(revenue, 0) AS revenue,
  round(100.0::DOUBLE * coalesce(customers, 0) / cohort_size, 1) AS retention_pct,
  CAST(round(sum(coalesce(revenue, 0)) OVER (PARTITION BY brand_id, cohort_month ORDER BY months_since)::DECIMAL(28,8) / cohort_size + 0.0000001, 2) AS DOUBLE) AS revenue_per_customer
FROM g LEFT JOIN c USING (brand_id, cohort_month, months_since)
