-- Products live for over 200 days that sold two units at most and don't carry the protected tag.
-- uses: catalogue_sync, variant_sales
WITH clock AS (SELECT CAST(max(created_at) AT TIME ZONE 'UTC' AS TIMESTAMP) AS as_of FROM shop_orders), c AS (
  SELECT * FROM catalogue_sync QUALIFY row_number() OVER (PARTITION BY product_handle ORDER BY product_created_at, product_id, variant_id) = 1
), s AS (
  SELECT product_handle, sum(quantity) AS units, sum(line_total_gbp) AS revenue, CAST(max(order_created_at) AS DATE) AS last_sale_date FROM variant_sales GROUP BY ALL
)
SELECT product_handle, product_title, CAST(date_diff('day', CAST(product_created_at AS DATE), CAST(as_of AS DATE)) AS INTEGER) AS age_days, coalesce(units, 0) AS lifetime_units,
  round(coalesce(revenue, 0), 2) AS lifetime_revenue, last_sale_date
FROM c CROSS JOIN clock LEFT JOIN s USING (product_handle)
WHERE age_days > 200 AND coalesce(units, 0) <= 2 AND NOT coalesce(contains(lower(product_tags), 'protected'), false)
