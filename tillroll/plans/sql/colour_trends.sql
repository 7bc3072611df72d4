-- Units by colour over 30, 60 and 90 days and in all, with their shares of all colours.
-- uses: variant_sales
WITH clock AS (SELECT CAST(max(created_at) AT TIME ZONE 'UTC' AS TIMESTAMP) AS as_of FROM shop_orders), s AS (
  SELECT trim(regexp_replace(regexp_replace(variant_title, '(?i)\s*/\s*(XS|S|M|L|XL|2XL|3XL|4XL|5XL|YXS|YS|YM|YL|YXL)\s*$', ''), '(?i)^\s*(XS|S|M|L|XL|2XL|3XL|4XL|5XL|YXS|YS|YM|YL|YXL)\s*/\s*', '')) AS colour, quantity,
    CASE WHEN order_created_at <= as_of THEN epoch(as_of - order_created_at) / 86400 ELSE 1e9 END AS age FROM variant_sales, clock
), c AS (
  SELECT colour, coalesce(sum(quantity) FILTER (WHERE age <= 30), 0) AS u30, coalesce(sum(quantity) FILTER (WHERE age <= 60), 0) AS u60, coalesce(sum(quantity) FILTER (WHERE age <= 90), 0) AS u90,
    sum(quantity) AS u_life FROM s GROUP BY colour
), t AS (
  SELECT *, sum(u30) OVER () AS t30, sum(u60) OVER () AS t60, sum(u90) OVER () AS t90, sum(u_life) OVER () AS t_life FROM c
)
SELECT colour, CASE WHEN u30 * 3 * 10 > u90 * 12 THEN 'rising' WHEN u30 * 3 * 10 < u90 * 8 THEN 'falling' ELSE 'stable' END AS trend, u30, round(u30 * 100.0::DOUBLE / nullif(t30, 0), 1) AS pct_30,
  u60, round(u60 * 100.0::DOUBLE / nullif(t60, 0), 1) AS pct_60, u90, round(u90 * 100.0::DOUBLE / nullif(t90, 0), 1) AS pct_90, u_life, round(u_life * 100.0::DOUBLE / nullif(t_life, 0), 1) AS pct_life
FROM t WHERE u_life >= 10
