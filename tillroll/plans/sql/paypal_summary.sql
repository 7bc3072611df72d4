-- Monthly wallet sales and refunds; the fee percentage is a mean of per-sale ratios.
WITH p AS (
  SELECT * FROM wallet_transactions WHERE provider = 'paypal'
  QUALIFY row_number() OVER (PARTITION BY transaction_id
    ORDER BY initiated_at DESC, status DESC, event_code DESC, amount DESC, fee DESC) = 1
), t AS (
  SELECT event_code, CAST(date_trunc('month', initiated_at AT TIME ZONE 'UTC') AS DATE) AS month,
    TRY_CAST(amount AS DECIMAL(18,4)) AS amt, abs(TRY_CAST(fee AS DECIMAL(18,4))) AS f,
    CASE WHEN TRY_CAST(fee AS DECIMAL(18,4)) IS NULL THEN TRY_CAST(amount AS DECIMAL(18,4))
         ELSE TRY_CAST(amount AS DECIMAL(18,4)) + TRY_CAST(fee AS DECIMAL(18,4)) END AS net
  FROM p WHERE status = 'S'
)
SELECT month, count(*) FILTER (WHERE event_code = 'T0006') AS sales,
  count(*) FILTER (WHERE event_code = 'T1107') AS refunds,
  CAST(round(sum(amt) FILTER (WHERE event_code = 'T0006'), 2) AS DECIMAL(18,4)) AS gross_sales,
  CAST(round(sum(f) FILTER (WHERE event_code = 'T0006'), 2) AS DECIMAL(18,4)) AS total_fees,
  CAST(round(sum(net) FILTER (WHERE event_code = 'T0006'), 2) AS DECIMAL(18,4)) AS net_received,
  round(avg(CAST(f AS DOUBLE) * 100 / CAST(amt AS DOUBLE)) FILTER (WHERE event_code = 'T0006' AND amt > 0), 3)
    AS avg_fee_pct
FROM t GROUP BY month
