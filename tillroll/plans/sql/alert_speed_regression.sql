-- Pages whose latest mobile score is more than 10 below the mean of the three days before it.
-- uses: page_audits_ingest
WITH m AS (
  SELECT * FROM page_audits_ingest WHERE strategy = 'mobile' AND score_performance IS NOT NULL
), latest AS (
  SELECT page_url, arg_max(date, date) AS d, arg_max(score_performance, date) AS s FROM m GROUP BY ALL
), base AS (
  SELECT l.page_url, avg(m.score_performance) AS b, count(*) AS n
  FROM latest l JOIN m ON m.page_url = l.page_url AND m.date >= l.d - 3 AND m.date < l.d
  GROUP BY ALL
)
SELECT l.page_url, l.d AS date, l.s AS latest_score,
  CAST(round(CAST(b.b AS DECIMAL(18,6)), 0) AS INTEGER) AS avg_3d_score,
  CAST(round(CAST(b.b AS DECIMAL(18,6)) - l.s, 0) AS INTEGER) AS drop_points, CAST(b.n AS INTEGER) AS baseline_days
FROM latest l JOIN base b USING (page_url)
WHERE l.s < b.b - 10
