-- New designs, new ads and campaigns due, each against its pace.
-- uses: catalogue_sync, ad_insights_ingest
WITH clock AS (SELECT CAST(max(created_at) AT TIME ZONE 'UTC' AS TIMESTAMP) AS as_of FROM shop_orders), d AS (
  SELECT count(DISTINCT product_handle) AS v FROM catalogue_sync, clock WHERE product_created_at BETWEEN as_of - INTERVAL 30 DAY AND as_of
), a AS (
  SELECT count(*) AS v FROM (SELECT ad_id, min(date) AS first FROM ad_insights_ingest GROUP BY ad_id), clock WHERE first >= CAST(as_of AS DATE) - 7
), e AS (
  SELECT count(*) AS v, min(CAST(send_time AT TIME ZONE 'UTC' AS TIMESTAMP)) AS next_at FROM (
    SELECT * FROM email_daily WHERE record_kind = 'campaign' QUALIFY row_number() OVER (PARTITION BY brand_id, object_id ORDER BY date DESC, send_time DESC NULLS LAST, status DESC) = 1), clock
  WHERE status = 'Scheduled' AND CAST(send_time AT TIME ZONE 'UTC' AS TIMESTAMP) BETWEEN as_of AND as_of + INTERVAL 7 DAY
)
SELECT 'Design' AS category, 1 AS sort_order, v AS value, CASE WHEN v < 50 THEN 'crit' WHEN v < 75 THEN 'warn' WHEN v < 90 THEN 'watch' ELSE 'ok' END AS level, CAST(NULL AS TIMESTAMP) AS next_at FROM d
UNION ALL SELECT 'Ads', 2, v, CASE WHEN v = 0 THEN 'crit' WHEN v < 3 THEN 'warn' ELSE 'ok' END, NULL FROM a
UNION ALL SELECT 'Email', 3, v, CASE WHEN v > 0 THEN 'ok' ELSE 'crit' END, next_at FROM e
