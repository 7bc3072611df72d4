-- Products that sell well against products tagged so; a run that would go too far changes no tags.
-- uses: catalogue_sync, variant_sales
WITH clock AS (SELECT CAST(max(created_at) AT TIME ZONE 'UTC' AS TIMESTAMP) AS as_of FROM shop_orders), c AS (
  SELECT product_id, bool_or(active) AS active, coalesce(bool_or(product_tags ILIKE '%best_seller%'), false) AS tagged FROM catalogue_sync GROUP BY ALL
), s AS (
  SELECT product_id, coalesce(sum(quantity) FILTER (WHERE order_created_at BETWEEN as_of - INTERVAL 30 DAY AND as_of), 0) AS u30, sum(quantity) AS u_life FROM variant_sales, clock GROUP BY ALL
), d AS (
  SELECT product_id, tagged, active AND coalesce(u_life, 0) >= 3 AND coalesce(u30, 0) > 0 AS good, coalesce(u30, 0) AS u30, coalesce(u_life, 0) AS u_life FROM c LEFT JOIN s USING (product_id)
), r AS (
  SELECT count(*) FILTER (WHERE good) NOT BETWEEN 1 AND 250 OR count(*) FILTER (WHERE tagged AND NOT good) > 30 AS refused FROM d
)
SELECT product_id, CASE WHEN good AND tagged THEN 'keep' WHEN good THEN 'add' ELSE 'remove' END AS action, u30, u_life FROM d, r WHERE (good OR tagged) AND (good AND tagged OR NOT refused)
