-- Search-console page and query rows by day; the newest fetch per dimension set, missing metrics 0.
WITH r AS (
  SELECT * FROM traffic_rows WHERE report IN ('search_pages', 'search_queries')
  QUALIFY row_number() OVER (PARTITION BY report, property_id, dimensions ORDER BY fetched_at DESC, metrics DESC) = 1
), k AS (
  SELECT report, TRY_STRPTIME(list_filter(dimensions, lambda x: x.name = 'date')[1].value, '%Y-%m-%d')::DATE AS date,
    property_id,
    CASE WHEN report = 'search_pages' THEN list_filter(dimensions, lambda x: x.name = 'page')[1].value
         ELSE list_filter(dimensions, lambda x: x.name = 'query')[1].value END AS dimension,
    coalesce(TRY_CAST(list_filter(metrics, lambda x: x.name = 'clicks')[1].value AS BIGINT), 0) AS clicks,
    coalesce(TRY_CAST(list_filter(metrics, lambda x: x.name = 'impressions')[1].value AS BIGINT), 0) AS impressions,
    coalesce(TRY_CAST(list_filter(metrics, lambda x: x.name = 'ctr')[1].value AS DOUBLE), 0) AS ctr,
    coalesce(TRY_CAST(list_filter(metrics, lambda x: x.name = 'position')[1].value AS DOUBLE), 0) AS position
  FROM r
)
SELECT report, date, property_id, dimension, CAST(sum(clicks) AS BIGINT) AS clicks,
  CAST(sum(impressions) AS BIGINT) AS impressions, max(ctr) AS ctr, max(position) AS position
FROM k GROUP BY ALL
