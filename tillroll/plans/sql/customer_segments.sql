-- Ratings of customers by the share of the brand's customers who are worse in recency, orders and revenue.
-- uses: orders_ingest, customers_sync
WITH o AS (
  SELECT brand_id, customer_id, CAST(floor(epoch((SELECT max(created_at) FROM shop_orders) - max(created_at AT TIME ZONE 'UTC')) / 86400) AS INTEGER) AS recency_days, count(*) AS orders, coalesce(sum(revenue_gbp), 0) AS revenue
  FROM orders_ingest WHERE financial_status NOT IN ('voided', 'refunded') AND customer_id IS NOT NULL GROUP BY ALL
), s AS (
  SELECT *, count(*) OVER (PARTITION BY brand_id) AS n, rank() OVER (PARTITION BY brand_id ORDER BY recency_days DESC) - 1 AS r,
    rank() OVER (PARTITION BY brand_id ORDER BY orders) - 1 AS f, rank() OVER (PARTITION BY brand_id ORDER BY revenue) - 1 AS m FROM o
), t AS (
  SELECT brand_id, customer_id, recency_days, orders, revenue, CAST(1 + 5 * r // n AS INTEGER) AS r_score, CAST(1 + 5 * f // n AS INTEGER) AS f_score, CAST(1 + 5 * m // n AS INTEGER) AS m_score FROM s
)
SELECT t.*, CASE WHEN r_score >= 4 AND f_score >= 4 THEN 'champion' WHEN r_score >= 4 AND orders = 1 THEN 'new' WHEN r_score >= 3 THEN 'active'
  WHEN f_score >= 4 THEN 'at_risk' ELSE 'lapsed' END AS segment, coalesce(c.accepts_marketing AND c.customer_email IS NOT NULL, false) AS can_email
FROM t LEFT JOIN customers_sync c USING (brand_id, customer_id)
