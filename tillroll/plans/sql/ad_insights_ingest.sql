-- Ad-level daily rows; the newest fetch (then greatest spend, impressions, clicks) wins.
WITH a AS (
  SELECT *, TRY_CAST(date_start AS DATE) AS d,
    coalesce(TRY_CAST(spend AS DECIMAL(18,4)), 0) AS sp, coalesce(TRY_CAST(impressions AS BIGINT), 0) AS im,
    coalesce(TRY_CAST(clicks AS BIGINT), 0) AS cl
  FROM ad_insights WHERE level = 'ad'
  QUALIFY row_number() OVER (PARTITION BY TRY_CAST(date_start AS DATE), brand_id, ad_id
    ORDER BY fetched_at DESC, sp DESC, im DESC, cl DESC) = 1
), c AS (
  SELECT *,
    coalesce(TRY_CAST(list_filter(actions, lambda x: x.action_type = 'omni_landing_page_view')[1].value AS BIGINT), 0) AS omni,
    coalesce(TRY_CAST(list_filter(actions, lambda x: x.action_type = 'landing_page_view')[1].value AS BIGINT), 0) AS lpv
  FROM a
)
SELECT d AS date, brand_id, 'meta' AS platform, CAST(ad_id AS VARCHAR) AS ad_id, CAST(campaign_id AS VARCHAR) AS campaign_id,
  campaign_name, ad_name, sp AS spend_gbp, im AS impressions, cl AS clicks,
  coalesce(TRY_CAST(reach AS BIGINT), 0) AS reach,
  CASE WHEN omni = 0 THEN lpv ELSE omni END AS landing_page_views,
  coalesce(TRY_CAST(list_filter(actions, lambda x: x.action_type = 'omni_add_to_cart')[1].value AS BIGINT), 0) AS add_to_cart_count,
  coalesce(TRY_CAST(list_filter(actions, lambda x: x.action_type = 'initiate_checkout')[1].value AS BIGINT), 0) AS initiate_checkout_count,
  coalesce(TRY_CAST(list_filter(actions, lambda x: x.action_type = 'omni_purchase')[1].value AS BIGINT), 0) AS meta_reported_purchases,
  CAST(coalesce(TRY_CAST(list_filter(action_values, lambda x: x.action_type = 'omni_purchase')[1].value AS DECIMAL(18,4)), 0) AS DECIMAL(18,4)) AS meta_reported_revenue,
  coalesce(TRY_CAST(video_3s_views[1].value AS BIGINT), 0) AS video_plays,
  coalesce(TRY_CAST(video_thruplay[1].value AS BIGINT), 0) AS video_thruplays
FROM c
