-- Product-breakdown ad rows, newest fetch per key, with the key's variant id resolved to the
-- catalogue (one catalogue row per variant id: smallest brand, then product id).
-- uses: catalogue_sync
WITH a AS (
  SELECT *, TRY_CAST(date_start AS DATE) AS d, coalesce(product_id, '') AS meta_product_id,
    coalesce(TRY_CAST(spend AS DECIMAL(18,4)), 0) AS sp, coalesce(TRY_CAST(impressions AS BIGINT), 0) AS im,
    coalesce(TRY_CAST(clicks AS BIGINT), 0) AS cl
  FROM ad_insights WHERE level = 'product'
  QUALIFY row_number() OVER (PARTITION BY TRY_CAST(date_start AS DATE), brand_id, ad_id, coalesce(product_id, '')
    ORDER BY fetched_at DESC, sp DESC, im DESC, cl DESC) = 1
), p AS (
  SELECT *, trim(CASE WHEN strpos(meta_product_id, ',') > 0 THEN meta_product_id[:strpos(meta_product_id, ',') - 1]
                      ELSE meta_product_id END) AS variant,
    CASE WHEN strpos(meta_product_id, ',') > 0 THEN trim(meta_product_id[strpos(meta_product_id, ',') + 1:]) END AS title
  FROM a
), v AS (
  SELECT variant_id, arg_min(product_id, (brand_id, product_id)) AS product_id,
    arg_min(product_title, (brand_id, product_id)) AS product_title
  FROM catalogue_sync GROUP BY ALL
)
SELECT p.d AS date, p.brand_id, CAST(p.ad_id AS VARCHAR) AS ad_id, p.meta_product_id,
  v.product_id AS shopify_product_id, CASE WHEN v.variant_id IS NOT NULL THEN p.variant END AS shopify_variant_id,
  CASE WHEN v.variant_id IS NOT NULL THEN v.product_title ELSE p.title END AS product_title,
  CASE WHEN v.variant_id IS NOT NULL THEN 'meta_catalog' ELSE 'unresolved' END AS resolution,
  p.sp AS spend_gbp, p.im AS impressions, p.cl AS clicks,
  coalesce(TRY_CAST(list_filter(p.actions, lambda x: x.action_type = 'omni_purchase')[1].value AS BIGINT), 0) AS meta_reported_purchases,
  CAST(coalesce(TRY_CAST(list_filter(p.action_values, lambda x: x.action_type = 'omni_purchase')[1].value AS DECIMAL(18,4)), 0) AS DECIMAL(18,4)) AS meta_reported_revenue
FROM p LEFT JOIN v ON v.variant_id = p.variant
