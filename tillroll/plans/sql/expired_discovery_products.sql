-- Products tagged for ad discovery (ILIKE '%ad_discovery%', so '_' is any character) that are more
-- than 45 days old at the data's clock (creation time of the newest landed order); the earliest row
-- per handle, ties by product id.
-- uses: catalogue_sync
WITH clock AS (
  SELECT CAST(max(created_at) AS DATE) AS today FROM shop_orders
), t AS (
  SELECT c.*, datediff('day', CAST(c.product_created_at AS DATE), clock.today) AS age_days
  FROM catalogue_sync c, clock
  WHERE c.product_tags ILIKE '%ad_discovery%'
)
SELECT product_handle, product_id, product_title, product_tags, CAST(age_days AS INTEGER) AS age_days
FROM t
WHERE age_days > 45
QUALIFY row_number() OVER (PARTITION BY product_handle ORDER BY product_created_at, product_id) = 1
