-- Scores on the latest audit date (smallest URL per path), the eight-day mean performance to one
-- decimal, and the traffic-light band.
-- uses: page_audits_ingest
WITH last AS (
  SELECT max(date) AS l FROM page_audits_ingest
), today AS (
  SELECT a.* FROM page_audits_ingest a, last WHERE a.date = last.l
  QUALIFY row_number() OVER (PARTITION BY page_path, strategy ORDER BY page_url) = 1
), mean8 AS (
  SELECT page_path, strategy, avg(score_performance) AS m
  FROM page_audits_ingest a, last WHERE a.date BETWEEN last.l - 7 AND last.l
  GROUP BY ALL
)
SELECT t.page_path, t.strategy, t.date, t.score_performance AS performance,
  CAST(round(CAST(m.m AS DECIMAL(18,6)), 1) AS DECIMAL(18,4)) AS avg_8d,
  t.score_seo AS seo, t.score_accessibility AS accessibility, t.score_best_practices AS best_practices,
  CASE WHEN t.score_performance >= 90 THEN 'green' WHEN t.score_performance >= 70 THEN 'amber' ELSE 'red' END AS status
FROM today t LEFT JOIN mean8 m USING (page_path, strategy)
