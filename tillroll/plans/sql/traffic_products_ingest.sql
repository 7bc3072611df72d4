-- Item-level analytics rows by day and channel group, with storefront product and variant ids
-- parsed from item ids of the form shopify_<market>_<product>_<variant>.
WITH r AS (
  SELECT * FROM traffic_rows WHERE report = 'products'
  QUALIFY row_number() OVER (PARTITION BY report, property_id, dimensions ORDER BY fetched_at DESC, metrics DESC) = 1
), k AS (
  SELECT TRY_STRPTIME(list_filter(dimensions, lambda x: x.name = 'date')[1].value, '%Y%m%d')::DATE AS date,
    property_id, list_filter(dimensions, lambda x: x.name = 'itemId')[1].value AS item_id,
    list_filter(dimensions, lambda x: x.name = 'sessionDefaultChannelGroup')[1].value AS cg, metrics
  FROM r
)
SELECT date, property_id, item_id,
  CASE WHEN cg IS NULL OR trim(cg) = '' THEN '(not set)' ELSE cg END AS channel_group,
  CASE WHEN regexp_full_match(item_id, 'shopify_[^_]+_(\d+)_(\d+)') THEN regexp_extract(item_id, '^shopify_[^_]+_(\d+)_(\d+)$', 1) END AS shopify_product_id,
  CASE WHEN regexp_full_match(item_id, 'shopify_[^_]+_(\d+)_(\d+)') THEN regexp_extract(item_id, '^shopify_[^_]+_(\d+)_(\d+)$', 2) END AS shopify_variant_id,
  CAST(sum(coalesce(TRY_CAST(list_filter(metrics, lambda x: x.name = 'itemsViewed')[1].value AS BIGINT), 0)) AS BIGINT) AS items_viewed,
  CAST(sum(coalesce(TRY_CAST(list_filter(metrics, lambda x: x.name = 'itemsAddedToCart')[1].value AS BIGINT), 0)) AS BIGINT) AS items_added_to_cart,
  CAST(sum(coalesce(TRY_CAST(list_filter(metrics, lambda x: x.name = 'itemsPurchased')[1].value AS BIGINT), 0)) AS BIGINT) AS items_purchased,
  CAST(sum(coalesce(TRY_CAST(list_filter(metrics, lambda x: x.name = 'itemRevenue')[1].value AS DECIMAL(18,4)), 0)) AS DECIMAL(18,4)) AS item_revenue
FROM k GROUP BY ALL
