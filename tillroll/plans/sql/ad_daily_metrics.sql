-- Ratio columns of daily ad rows, each NULL on a zero divisor and rounded half up to 4 places;
-- amounts are scaled to whole ten-thousandths so the rounding is exact integer arithmetic.
-- uses: ad_insights_ingest
WITH s AS (
  SELECT date, brand_id, ad_id,
    CAST(spend_gbp * 10000 AS HUGEINT) AS spend, CAST(meta_reported_revenue * 10000 AS HUGEINT) AS rev,
    CAST(clicks AS HUGEINT) * 10000 AS clicks, CAST(impressions AS HUGEINT) * 10000 AS imps,
    CAST(video_plays AS HUGEINT) * 10000 AS plays, CAST(video_thruplays AS HUGEINT) * 10000 AS thru
  FROM ad_insights_ingest
)
SELECT date, brand_id, ad_id,
  CASE WHEN clicks <> 0 THEN CAST(sign(spend) * sign(clicks) * ((abs(spend) * 20000 + abs(clicks)) // (2 * abs(clicks))) * 0.0001 AS DECIMAL(18,4)) END AS cpc,
  CASE WHEN imps <> 0 THEN CAST(sign(spend) * sign(imps) * ((abs(spend) * 20000000 + abs(imps)) // (2 * abs(imps))) * 0.0001 AS DECIMAL(18,4)) END AS cpm,
  CASE WHEN imps <> 0 THEN CAST(sign(clicks) * sign(imps) * ((abs(clicks) * 20000 + abs(imps)) // (2 * abs(imps))) * 0.0001 AS DECIMAL(18,4)) END AS ctr,
  CASE WHEN imps <> 0 THEN CAST(sign(plays) * sign(imps) * ((abs(plays) * 20000 + abs(imps)) // (2 * abs(imps))) * 0.0001 AS DECIMAL(18,4)) END AS thumb_stop_ratio,
  CASE WHEN imps <> 0 THEN CAST(sign(thru) * sign(imps) * ((abs(thru) * 20000 + abs(imps)) // (2 * abs(imps))) * 0.0001 AS DECIMAL(18,4)) END AS hook_rate,
  CASE WHEN spend <> 0 THEN CAST(sign(rev) * sign(spend) * ((abs(rev) * 20000 + abs(spend)) // (2 * abs(spend))) * 0.0001 AS DECIMAL(18,4)) END AS meta_reported_roas
FROM s
