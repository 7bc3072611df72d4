-- Five products for each customer, by the confidence with which others bought them with the customer's own.
-- uses: variant_sales, orders_ingest, bought_together, catalogue_sync
WITH owned AS (
  SELECT DISTINCT v.brand_id, o.customer_id, v.product_id FROM variant_sales v JOIN orders_ingest o USING (order_id)
  WHERE o.customer_id IS NOT NULL AND v.product_id IS NOT NULL
), leads AS (
  SELECT brand_id, product_a AS had, product_b AS product_id, CAST(confidence_ab AS DECIMAL(18,4)) AS score FROM bought_together
  UNION ALL SELECT brand_id, product_b, product_a, CAST(confidence_ba AS DECIMAL(18,4)) FROM bought_together
), s AS (
  SELECT w.brand_id, w.customer_id, l.product_id, sum(l.score) AS score
  FROM owned w JOIN leads l ON l.brand_id = w.brand_id AND l.had = w.product_id
  WHERE (l.brand_id, l.product_id) IN (SELECT (brand_id, product_id) FROM catalogue_sync WHERE active)
  GROUP BY ALL
), k AS (
  SELECT s.*, row_number() OVER (PARTITION BY s.brand_id, s.customer_id ORDER BY s.score DESC, s.product_id) AS position
  FROM s ANTI JOIN owned w ON w.brand_id = s.brand_id AND w.customer_id = s.customer_id AND w.product_id = s.product_id
)
SELECT brand_id, customer_id, CAST(position AS INT) AS position, product_id, score FROM k WHERE position <= 5
