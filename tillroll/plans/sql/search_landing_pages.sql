-- Monthly search results by page, with the page's visits and the sales of the product it shows.
-- uses: search_console_ingest, traffic_pages_ingest, variant_sales
WITH s AS (
  SELECT property_id, date_trunc('month', date)::DATE AS month,
    coalesce(nullif(regexp_extract(dimension, '^(?:[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*)?([^?#]*)', 1), ''), CASE WHEN dimension IS NOT NULL THEN '/' END) AS page_path,
    sum(clicks) AS clicks, sum(impressions) AS impressions, sum(position * impressions) AS weighted
  FROM search_console_ingest WHERE report = 'search_pages' GROUP BY ALL
), p AS (
  SELECT property_id, date_trunc('month', date)::DATE AS month, coalesce(nullif(regexp_extract(page_path, '^[^?#]*'), ''), '/') AS page_path,
    sum(entrances) AS entrances, sum(page_views) AS page_views
  FROM traffic_pages_ingest GROUP BY ALL
), v AS (
  SELECT 'prop-' || brand_id AS property_id, date_trunc('month', order_created_at AT TIME ZONE 'UTC' AT TIME ZONE 'Europe/London')::DATE AS month,
    product_handle, sum(quantity) AS units, sum(line_total_gbp) AS revenue
  FROM variant_sales GROUP BY ALL
)
SELECT s.property_id, s.month, s.page_path, CAST(s.clicks AS BIGINT) AS clicks, CAST(s.impressions AS BIGINT) AS impressions,
  CASE WHEN s.impressions > 0 THEN round(s.clicks::DOUBLE * 100 / s.impressions, 2) END AS ctr_pct,
  CASE WHEN s.impressions > 0 THEN s.weighted / s.impressions END AS avg_position, CAST(coalesce(b.clicks, 0) AS BIGINT) AS clicks_before,
  CAST(coalesce(p.entrances, 0) AS BIGINT) AS entrances, CAST(coalesce(p.page_views, 0) AS BIGINT) AS page_views,
  CAST(coalesce(v.units, 0) AS BIGINT) AS units, coalesce(v.revenue, 0) AS revenue
FROM s
LEFT JOIN s b ON b.property_id = s.property_id AND b.month = s.month - INTERVAL 1 MONTH AND b.page_path = s.page_path
LEFT JOIN p ON p.property_id = s.property_id AND p.month = s.month AND p.page_path = s.page_path
LEFT JOIN v ON v.property_id = s.property_id AND v.month = s.month AND s.page_path LIKE '%/products/%'
  AND v.product_handle = list_last(string_split(s.page_path, '/products/'))
