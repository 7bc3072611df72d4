-- The five designs that sell best in each country, over 90 days.
-- uses: variant_sales
WITH clock AS (SELECT CAST(max(created_at) AT TIME ZONE 'UTC' AS TIMESTAMP) AS as_of FROM shop_orders), s AS (
  SELECT shipping_country_code AS country, trim(product_title) AS design, sum(quantity) AS units FROM variant_sales, clock
  WHERE order_created_at BETWEEN as_of - INTERVAL 90 DAY AND as_of AND shipping_country_code IS NOT NULL GROUP BY ALL
), r AS (
  SELECT *, sum(units) OVER (PARTITION BY country) AS total, row_number() OVER (PARTITION BY country ORDER BY units DESC, design) AS k FROM s
)
SELECT country, any_value(total) AS total_units, max(design) FILTER (WHERE k = 1) AS design_1, max(round(units * 100.0::DOUBLE / total, 1)) FILTER (WHERE k = 1) AS share_1, max(design) FILTER (WHERE k = 2) AS design_2, max(round(units * 100.0::DOUBLE / total, 1)) FILTER (WHERE k = 2) AS share_2, max(design) FILTER (WHERE k = 3) AS design_3, max(round(units * 100.0::DOUBLE / total, 1)) FILTER (WHERE k = 3) AS share_3, max(design) FILTER (WHERE k = 4) AS design_4, max(round(units * 100.0::DOUBLE / total, 1)) FILTER (WHERE k = 4) AS share_4, max(design) FILTER (WHERE k = 5) AS design_5, max(round(units * 100.0::DOUBLE / total, 1)) FILTER (WHERE k = 5) AS share_5
FROM r WHERE total >= 3 GROUP BY country
