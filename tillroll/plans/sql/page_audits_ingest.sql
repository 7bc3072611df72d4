-- Daily page-speed rows: latest fetch per day, scores x100 rounded half to even, seven audit values.
WITH a AS (
  SELECT *, CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS d FROM page_audits
  QUALIFY row_number() OVER (PARTITION BY CAST(fetched_at AT TIME ZONE 'UTC' AS DATE), page_url, strategy
    ORDER BY fetched_at DESC) = 1
), p AS (
  SELECT *, regexp_extract(page_url, '^[a-zA-Z][a-zA-Z0-9+.-]*://[^/?#]*([^?#]*)', 1) AS path FROM a
)
SELECT d AS date, page_url, substr(CASE WHEN path = '' OR path IS NULL THEN '/' ELSE path END, 1, 1024) AS page_path,
  strategy,
  CAST(round_even(list_filter(categories, lambda c: c.id = 'performance')[1].score * 100, 0) AS INTEGER) AS score_performance,
  CAST(round_even(list_filter(categories, lambda c: c.id = 'seo')[1].score * 100, 0) AS INTEGER) AS score_seo,
  CAST(round_even(list_filter(categories, lambda c: c.id = 'accessibility')[1].score * 100, 0) AS INTEGER) AS score_accessibility,
  CAST(round_even(list_filter(categories, lambda c: c.id = 'best-practices')[1].score * 100, 0) AS INTEGER) AS score_best_practices,
  list_filter(audits, lambda x: x.id = 'first-contentful-paint')[1].numeric_value AS fcp_ms,
  list_filter(audits, lambda x: x.id = 'largest-contentful-paint')[1].numeric_value AS lcp_ms,
  list_filter(audits, lambda x: x.id = 'total-blocking-time')[1].numeric_value AS tbt_ms,
  list_filter(audits, lambda x: x.id = 'cumulative-layout-shift')[1].numeric_value AS cls,
  list_filter(audits, lambda x: x.id = 'speed-index')[1].numeric_value AS speed_index_ms,
  list_filter(audits, lambda x: x.id = 'interactive')[1].numeric_value AS tti_ms,
  list_filter(audits, lambda x: x.id = 'server-response-time')[1].numeric_value AS ttfb_ms,
  CAST(fetched_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS fetched_at
FROM p
