-- Distinct customer emails and orders per calendar quarter (UTC) for the two full quarters before the
-- quarter of the data's clock (creation time of the newest landed order); an empty quarter gives 0.
-- uses: orders_ingest
WITH clock AS (
  SELECT date_trunc('quarter', CAST(max(created_at) AS DATE)) AS q_now FROM shop_orders
), spine AS (
  SELECT CAST(q_now - INTERVAL 6 MONTH AS DATE) AS quarter FROM clock
  UNION ALL
  SELECT CAST(q_now - INTERVAL 3 MONTH AS DATE) FROM clock
), o AS (
  SELECT CAST(date_trunc('quarter', CAST(created_at AS DATE)) AS DATE) AS quarter, customer_email, order_id
  FROM orders_ingest
)
SELECT s.quarter, CAST(count(DISTINCT o.customer_email) AS BIGINT) AS unique_customers,
  CAST(count(DISTINCT o.order_id) AS BIGINT) AS orders
FROM spine s LEFT JOIN o ON o.quarter = s.quarter
GROUP BY s.quarter
