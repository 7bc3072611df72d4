-- Open, click, conversion and submit rates of email rows: NULL on a zero divisor, rounded half up
-- to 4 places with exact integer arithmetic.
-- uses: email_ingest
WITH s AS (
  SELECT date, brand_id, record_kind, object_key,
    CAST(emails_delivered AS HUGEINT) AS delivered, CAST(unique_opens AS HUGEINT) AS opens,
    CAST(unique_clicks AS HUGEINT) AS clicks, CAST(conversions AS HUGEINT) AS conv,
    CAST(form_views AS HUGEINT) AS views, CAST(form_submits AS HUGEINT) AS submits
  FROM email_ingest
)
SELECT date, brand_id, record_kind, object_key,
  CASE WHEN delivered <> 0 THEN CAST(sign(opens) * sign(delivered) * ((abs(opens) * 20000 + abs(delivered)) // (2 * abs(delivered))) * 0.0001 AS DECIMAL(18,4)) END AS open_rate,
  CASE WHEN delivered <> 0 THEN CAST(sign(clicks) * sign(delivered) * ((abs(clicks) * 20000 + abs(delivered)) // (2 * abs(delivered))) * 0.0001 AS DECIMAL(18,4)) END AS click_rate,
  CASE WHEN delivered <> 0 THEN CAST(sign(conv) * sign(delivered) * ((abs(conv) * 20000 + abs(delivered)) // (2 * abs(delivered))) * 0.0001 AS DECIMAL(18,4)) END AS conversion_rate,
  CASE WHEN views <> 0 THEN CAST(sign(submits) * sign(views) * ((abs(submits) * 20000 + abs(views)) // (2 * abs(views))) * 0.0001 AS DECIMAL(18,4)) END AS submit_rate
FROM s
