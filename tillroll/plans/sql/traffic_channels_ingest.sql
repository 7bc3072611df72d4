-- Volume and conversion channel reports merged on five dimensions; blanks are (not set), missing metrics 0.
WITH r AS (
  SELECT * FROM traffic_rows WHERE report IN ('channels_volume', 'channels_conversion')
  QUALIFY row_number() OVER (PARTITION BY report, property_id, dimensions ORDER BY fetched_at DESC, metrics DESC) = 1
), k AS (
  SELECT report, property_id,
    TRY_STRPTIME(list_filter(dimensions, lambda x: x.name = 'date')[1].value, '%Y%m%d')::DATE AS date,
    list_filter(dimensions, lambda x: x.name = 'sessionDefaultChannelGroup')[1].value AS cg,
    list_filter(dimensions, lambda x: x.name = 'sessionSource')[1].value AS src,
    list_filter(dimensions, lambda x: x.name = 'sessionMedium')[1].value AS med,
    list_filter(dimensions, lambda x: x.name = 'sessionCampaignName')[1].value AS camp,
    metrics
  FROM r
), m AS (
  SELECT date, property_id,
    CASE WHEN cg IS NULL OR trim(cg) = '' THEN '(not set)' ELSE cg END AS channel_group,
    CASE WHEN src IS NULL OR trim(src) = '' THEN '(not set)' ELSE src END AS source,
    CASE WHEN med IS NULL OR trim(med) = '' THEN '(not set)' ELSE med END AS medium,
    CASE WHEN camp IS NULL OR trim(camp) = '' THEN '(not set)' ELSE camp END AS campaign,
    CASE WHEN report = 'channels_volume' THEN coalesce(TRY_CAST(list_filter(metrics, lambda x: x.name = 'sessions')[1].value AS BIGINT), 0) ELSE 0 END AS sessions,
    CASE WHEN report = 'channels_volume' THEN coalesce(TRY_CAST(list_filter(metrics, lambda x: x.name = 'engagedSessions')[1].value AS BIGINT), 0) ELSE 0 END AS engaged_sessions,
    CASE WHEN report = 'channels_volume' THEN coalesce(TRY_CAST(list_filter(metrics, lambda x: x.name = 'newUsers')[1].value AS BIGINT), 0) ELSE 0 END AS new_users,
    CASE WHEN report <> 'channels_volume' THEN coalesce(TRY_CAST(list_filter(metrics, lambda x: x.name = 'addToCarts')[1].value AS BIGINT), 0) ELSE 0 END AS add_to_carts,
    CASE WHEN report <> 'channels_volume' THEN coalesce(TRY_CAST(list_filter(metrics, lambda x: x.name = 'checkouts')[1].value AS BIGINT), 0) ELSE 0 END AS checkouts,
    CASE WHEN report <> 'channels_volume' THEN coalesce(TRY_CAST(list_filter(metrics, lambda x: x.name = 'ecommercePurchases')[1].value AS BIGINT), 0) ELSE 0 END AS ecommerce_purchases,
    CASE WHEN report <> 'channels_volume' THEN coalesce(TRY_CAST(list_filter(metrics, lambda x: x.name = 'purchaseRevenue')[1].value AS DECIMAL(18,4)), 0) ELSE 0 END AS total_revenue
  FROM k
)
SELECT date, property_id, channel_group, source, medium, campaign,
  sum(sessions) AS sessions, sum(engaged_sessions) AS engaged_sessions, sum(new_users) AS new_users,
  sum(add_to_carts) AS add_to_carts, sum(checkouts) AS checkouts, sum(ecommerce_purchases) AS ecommerce_purchases,
  CAST(sum(total_revenue) AS DECIMAL(18,4)) AS total_revenue
FROM m GROUP BY ALL
