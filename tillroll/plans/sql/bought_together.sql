-- Pairs of products sold in one order, each order counted once.
-- uses: variant_sales
WITH i AS (SELECT DISTINCT brand_id, order_id, product_id FROM variant_sales WHERE product_id IS NOT NULL),
p AS (SELECT brand_id, product_id, count(*) AS n FROM i GROUP BY ALL),
t AS (SELECT brand_id, count(DISTINCT order_id) AS total FROM i GROUP BY ALL),
b AS (SELECT x.brand_id, x.product_id AS product_a, y.product_id AS product_b, count(*) AS orders_both
      FROM i x JOIN i y ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY ALL)
SELECT b.*, pa.n AS orders_a, pb.n AS orders_b, round(100.0::DOUBLE * orders_both / total, 4) AS support_pct,
  round(1.0::DOUBLE * orders_both / pa.n, 4) AS confidence_ab, round(1.0::DOUBLE * orders_both / pb.n, 4) AS confidence_ba,
  round(1.0::DOUBLE * orders_both * total / (pa.n * pb.n), 4) AS lift
FROM b JOIN p pa ON pa.brand_id = b.brand_id AND pa.product_id = product_a JOIN p pb ON pb.brand_id = b.brand_id AND pb.product_id = product_b
JOIN t ON t.brand_id = b.brand_id
