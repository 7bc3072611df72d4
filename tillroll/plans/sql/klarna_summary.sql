-- Monthly pay-later sales in pounds: distinct captures, gross, fees and fee as a ratio of sums.
WITH k AS (
  SELECT * FROM wallet_transactions WHERE provider = 'klarna'
  QUALIFY row_number() OVER (PARTITION BY coalesce(transaction_id, klarna_order_id), event_code, detailed_type
    ORDER BY initiated_at DESC, amount DESC, currency DESC, payment_reference DESC) = 1
), t AS (
  SELECT transaction_id AS capture_id, event_code AS type, TRY_CAST(amount AS DECIMAL(18,4)) AS amount,
    CAST(date_trunc('month', initiated_at AT TIME ZONE 'UTC') AS DATE) AS month
  FROM k WHERE currency = 'GBP'
), m AS (
  SELECT month, count(DISTINCT capture_id) FILTER (WHERE type = 'SALE') AS captures,
    sum(amount) FILTER (WHERE type = 'SALE') AS s, sum(amount) FILTER (WHERE type = 'FEE') AS f
  FROM t GROUP BY month
)
SELECT month, captures, CAST(round(s, 2) AS DECIMAL(18,4)) AS gross_sales,
  CAST(round(f, 2) AS DECIMAL(18,4)) AS total_fees,
  CASE WHEN s <> 0 THEN round(CAST(f AS DOUBLE) * 100 / CAST(s AS DOUBLE), 3) END AS effective_fee_pct
FROM m
