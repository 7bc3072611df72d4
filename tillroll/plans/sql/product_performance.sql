-- Sales pace, momentum, ranks and best colour of products that sell.
-- uses: catalogue_sync, variant_sales
WITH clock AS (SELECT CAST(max(created_at) AT TIME ZONE 'UTC' AS TIMESTAMP) AS as_of FROM shop_orders), s AS (
  SELECT product_id, quantity AS q, trim(regexp_replace(regexp_replace(variant_title, '(?i)\s*/\s*(XS|S|M|L|XL|2XL|3XL|4XL|5XL|YXS|YS|YM|YL|YXL)\s*$', ''), '(?i)^\s*(XS|S|M|L|XL|2XL|3XL|4XL|5XL|YXS|YS|YM|YL|YXL)\s*/\s*', '')) AS colour, CASE WHEN order_created_at <= as_of THEN epoch(as_of - order_created_at) / 86400 ELSE 1e9 END AS age FROM variant_sales, clock WHERE product_id IS NOT NULL
), u AS (
  SELECT product_id, coalesce(sum(q) FILTER (WHERE age <= 7), 0) AS u7, coalesce(sum(q) FILTER (WHERE age <= 30), 0) AS u30, coalesce(sum(q) FILTER (WHERE age > 30 AND age <= 60), 0) AS u30_prior,
    coalesce(sum(q) FILTER (WHERE age <= 90), 0) AS u90, sum(q) AS u_life FROM s GROUP BY ALL
), k AS (SELECT *, rank() OVER (ORDER BY u30 DESC) AS rank_now, rank() OVER (ORDER BY u30_prior DESC) AS rank_prior FROM u),
b AS (
  SELECT product_id, colour FROM s WHERE age <= 90 AND colour IS NOT NULL GROUP BY product_id, colour QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY sum(q) DESC, colour) = 1
), c AS (SELECT * FROM catalogue_sync WHERE active QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY variant_id) = 1),
v AS (
  SELECT k.*, trim(regexp_replace(product_title, '(?i) T-Shirt$', '')) AS design, CAST(date_diff('day', CAST(product_created_at AS DATE), CAST(as_of AS DATE)) AS INTEGER) AS days_live,
    u7 / 7.0::DOUBLE AS recent, u90::DOUBLE / nullif(least(days_live, 90), 0) AS overall FROM k JOIN c USING (product_id) CROSS JOIN clock WHERE u_life >= 3 AND u30 > 0
)
SELECT product_id, design, days_live, u7, u30, u30_prior, u90, u_life, round(recent, 3) AS recent_vel, round(overall, 3) AS overall_vel,
  CASE WHEN u30 >= 5 AND recent > overall * 1.5 + 1e-9 THEN 'accelerating' WHEN u30 >= 5 AND recent >= overall * 0.8 - 1e-9 THEN 'steady' WHEN u30 >= 5 THEN 'declining'
    WHEN u30_prior = 0 AND u30 >= 3 THEN 'new_entry' ELSE 'early' END AS momentum, rank_now, rank_prior, colour AS best_colour
FROM v LEFT JOIN b USING (product_id)
