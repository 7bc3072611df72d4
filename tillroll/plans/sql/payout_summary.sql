-- Paid payouts by month with the effective fee rate as fees over gross charges.
WITH l AS (
  SELECT * FROM payout_lines QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY processed_at DESC) = 1
), p AS (
  SELECT payout_id, max(TRY_CAST(payout_date AS DATE)) AS payout_date, max(payout_status) AS status,
    sum(TRY_CAST(net AS DECIMAL(18,4))) AS amount_gbp,
    coalesce(sum(TRY_CAST(amount AS DECIMAL(18,4))) FILTER (WHERE type = 'charge'), 0) AS charges_gross,
    coalesce(sum(TRY_CAST(fee AS DECIMAL(18,4))) FILTER (WHERE type = 'charge'), 0) AS charges_fees,
    coalesce(sum(TRY_CAST(amount AS DECIMAL(18,4))) FILTER (WHERE type = 'refund'), 0) AS refunds_gross,
    coalesce(sum(TRY_CAST(amount AS DECIMAL(18,4))) FILTER (WHERE type = 'adjustment'), 0) AS adjustments_gross
  FROM l GROUP BY payout_id
), m AS (
  SELECT CAST(date_trunc('month', payout_date) AS DATE) AS month, count(DISTINCT payout_id) AS payouts,
    sum(amount_gbp) AS n, sum(charges_gross) AS g, sum(charges_fees) AS f, sum(refunds_gross) AS r,
    sum(adjustments_gross) AS a
  FROM p WHERE status = 'paid' GROUP BY 1
)
SELECT month, payouts, CAST(round(n, 2) AS DECIMAL(18,4)) AS net_paid_to_bank,
  CAST(round(g, 2) AS DECIMAL(18,4)) AS gross_sales, CAST(round(f, 2) AS DECIMAL(18,4)) AS total_shopify_fees,
  CAST(round(r, 2) AS DECIMAL(18,4)) AS total_refunds, CAST(round(a, 2) AS DECIMAL(18,4)) AS total_adjustments,
  CASE WHEN g <> 0 THEN round(CAST(f AS DOUBLE) * 100 / CAST(g AS DOUBLE), 3) END AS effective_fee_pct
FROM m
