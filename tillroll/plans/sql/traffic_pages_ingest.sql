-- Daily page rows (paths cut to 1024 characters, means weighted by views) with entrances from the
-- landing-page report on the same day, property and path; 0 when there are none.
WITH r AS (
  SELECT * FROM traffic_rows WHERE report IN ('pages', 'landing_pages')
  QUALIFY row_number() OVER (PARTITION BY report, property_id, dimensions ORDER BY fetched_at DESC, metrics DESC) = 1
), k AS (
  SELECT report, TRY_STRPTIME(list_filter(dimensions, lambda x: x.name = 'date')[1].value, '%Y%m%d')::DATE AS date,
    property_id,
    substr(list_filter(dimensions, lambda x: x.name = CASE WHEN report = 'pages' THEN 'pagePath' ELSE 'landingPage' END)[1].value, 1, 1024) AS page_path,
    coalesce(TRY_CAST(list_filter(metrics, lambda x: x.name = 'screenPageViews')[1].value AS BIGINT), 0) AS views,
    coalesce(TRY_CAST(list_filter(metrics, lambda x: x.name = 'activeUsers')[1].value AS BIGINT), 0) AS users,
    coalesce(TRY_CAST(list_filter(metrics, lambda x: x.name = 'averageSessionDuration')[1].value AS DOUBLE), 0) AS dur,
    coalesce(TRY_CAST(list_filter(metrics, lambda x: x.name = 'bounceRate')[1].value AS DOUBLE), 0) AS bounce,
    coalesce(TRY_CAST(list_filter(metrics, lambda x: x.name = 'sessions')[1].value AS BIGINT), 0) AS sessions
  FROM r
), p AS (
  SELECT date, property_id, page_path, CAST(sum(views) AS BIGINT) AS page_views, CAST(sum(users) AS BIGINT) AS active_users,
    coalesce(CASE WHEN sum(views) <> 0 THEN sum(dur * views) / sum(views) END, avg(dur)) AS avg_session_duration,
    coalesce(CASE WHEN sum(views) <> 0 THEN sum(bounce * views) / sum(views) END, avg(bounce)) AS bounce_rate
  FROM k WHERE report = 'pages' GROUP BY ALL
), l AS (
  SELECT date, property_id, page_path, sum(sessions) AS entrances FROM k WHERE report = 'landing_pages' GROUP BY ALL
)
SELECT p.date, p.property_id, p.page_path, p.page_views, p.active_users, p.avg_session_duration, p.bounce_rate,
  CAST(coalesce(l.entrances, 0) AS BIGINT) AS entrances
FROM p LEFT JOIN l ON p.date = l.date AND p.property_id = l.property_id AND p.page_path = l.page_path
