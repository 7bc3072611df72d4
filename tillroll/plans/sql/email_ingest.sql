-- Email campaign, flow-message and form rows; flow key is flow:message; name falls back to the key.
WITH e AS (
  SELECT *, TRY_CAST(date AS DATE) AS d,
    CASE WHEN record_kind = 'flow' THEN concat_ws(':', object_id, message_id) ELSE object_id END AS object_key
  FROM email_daily
), p AS (
  SELECT * FROM e
  QUALIFY row_number() OVER (PARTITION BY d, brand_id, record_kind, object_key
    ORDER BY coalesce(delivered, -1) DESC, coalesce(form_views, -1) DESC, unique_opens DESC NULLS LAST,
      unique_clicks DESC NULLS LAST, conversions DESC NULLS LAST, conversion_value DESC NULLS LAST,
      form_submits DESC NULLS LAST, name DESC NULLS LAST, status DESC NULLS LAST, send_time DESC NULLS LAST) = 1
)
SELECT d AS date, brand_id, record_kind, object_key,
  CASE WHEN name IS NULL OR trim(name) = '' THEN object_key ELSE name END AS name,
  CASE WHEN record_kind = 'campaign' THEN status END AS campaign_status,
  coalesce(delivered, 0) AS emails_delivered, coalesce(unique_opens, 0) AS unique_opens,
  coalesce(unique_clicks, 0) AS unique_clicks, coalesce(conversions, 0) AS conversions,
  CAST(coalesce(TRY_CAST(conversion_value AS DECIMAL(18,4)), 0) AS DECIMAL(18,4)) AS revenue_attributed,
  coalesce(form_views, 0) AS form_views, coalesce(form_submits, 0) AS form_submits
FROM p
