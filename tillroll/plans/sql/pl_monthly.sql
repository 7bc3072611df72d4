-- Monthly profit and loss.  Sales, refunds (by the sale's month), costs and bank movements count by London month.  Card charges for ads
-- count if there are any, else what the platform reports.  Percentages are of gross revenue.
-- uses: orders_ingest, reconciled_orders, variant_sales, card_statement_ingest, bank_ingest, ad_insights_ingest, payouts_ingest
WITH o AS (
  SELECT CAST(date_trunc('month', o.created_at AT TIME ZONE 'UTC' AT TIME ZONE 'Europe/London') AS DATE) AS month, r.*, x.refunded_at
  FROM orders_ingest o JOIN reconciled_orders r USING (order_id)
  JOIN (SELECT CAST(id AS VARCHAR) AS order_id, refunds[1].processed_at AS refunded_at FROM shop_orders QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1) x USING (order_id)
), e AS (
  SELECT month, 'orders' AS k, 1 AS v FROM o WHERE financial_status NOT IN ('voided', 'refunded')
  UNION ALL SELECT month, 'gross', revenue_gbp FROM o WHERE financial_status NOT IN ('voided', 'refunded')
  UNION ALL SELECT month, 'fees', total_payment_fees FROM o WHERE financial_status NOT IN ('voided', 'refunded')
  UNION ALL SELECT month, 'refunds', refund_amount_gbp FROM o WHERE financial_status IN ('refunded', 'partially_refunded') AND refunded_at IS NOT NULL
  UNION ALL SELECT CAST(date_trunc('month', order_created_at AT TIME ZONE 'UTC' AT TIME ZONE 'Europe/London') AS DATE), 'cogs', coalesce(line_cogs_gbp, 0) FROM variant_sales
  UNION ALL SELECT CAST(date_trunc('month', transaction_date) AS DATE), CASE WHEN our_category = 'FULFILMENT' THEN 'cogs_card'
      WHEN our_category NOT IN ('CARD_REPAYMENT', 'DRAWINGS', 'ADS_META', 'AMEX_PAYMENT_RECEIVED') THEN 'card' ELSE 'none' END,
    CASE WHEN transaction_type = 'credit' THEN -abs(amount_gbp) ELSE amount_gbp END FROM card_statement_ingest WHERE transaction_type <> 'payment'
  UNION ALL SELECT CAST(date_trunc('month', transaction_date) AS DATE), 'card_ads', amount_gbp FROM card_statement_ingest WHERE transaction_type <> 'payment' AND our_category = 'ADS_META' AND amount_gbp > 0
  UNION ALL SELECT CAST(date_trunc('month', date) AS DATE), 'ads', spend_gbp FROM ad_insights_ingest
  UNION ALL SELECT CAST(date_trunc('month', created_at AT TIME ZONE 'UTC' AT TIME ZONE 'Europe/London') AS DATE),
    CASE our_category WHEN 'DRAWINGS' THEN 'drawings' WHEN 'Tax' THEN 'tax' ELSE CASE WHEN amount_gbp < 0 AND our_category NOT IN ('Income', 'CARD_REPAYMENT') THEN 'bank' ELSE 'none' END END, amount_gbp FROM bank_ingest
  UNION ALL SELECT CAST(date_trunc('month', created_at AT TIME ZONE 'UTC' AT TIME ZONE 'Europe/London') AS DATE), 'moved', amount_gbp FROM bank_ingest
  UNION ALL SELECT CAST(date_trunc('month', payout_date - 2) AS DATE), 'pending', net FROM payouts_ingest WHERE payout_status IN ('in_transit', 'scheduled')
), m AS (
  PIVOT e ON k IN ('orders', 'gross', 'fees', 'refunds', 'cogs', 'cogs_card', 'card', 'card_ads', 'ads', 'drawings', 'tax', 'bank', 'moved', 'pending') USING CAST(coalesce(sum(v), 0) AS DECIMAL(28,6)) GROUP BY month
), f AS (
  SELECT *, CASE WHEN card_ads > 0 THEN card_ads ELSE ads END AS spend, gross - refunds - cogs AS gp, gp - spend AS after, after - fees - card - abs(bank) AS op, op - abs(tax) - abs(drawings) AS cash,
    nullif(gross, 0) AS g FROM m WHERE month IS NOT NULL
)
SELECT month, CAST(orders AS BIGINT) AS orders, round(coalesce(gross / nullif(orders, 0), 0), 2) AS aov, round(gross, 2) AS gross_revenue, round(refunds, 2) AS refunds, round(gross - refunds, 2) AS net_revenue,
  round(cogs, 2) AS cogs_orders, round(cogs_card, 2) AS cogs_card, round(gp, 2) AS gross_profit, round(gp * 100 / g, 2) AS gross_margin_pct, round(spend, 2) AS ad_spend, round(gross / nullif(spend, 0), 2) AS mer,
  round(after, 2) AS after_ads, round(after * 100 / g, 2) AS after_ads_pct, round(fees, 2) AS payment_fees, round(card, 2) AS card_overheads, round(abs(bank), 2) AS bank_overheads,
  round(fees + card + abs(bank), 2) AS total_overheads, round(op, 2) AS operating_profit, round(op * 100 / g, 2) AS operating_margin_pct, round(abs(tax), 2) AS tax, round(abs(drawings), 2) AS drawings,
  round(cash, 2) AS net_cash, round(cash * 100 / g, 2) AS net_cash_pct, round(moved, 2) AS bank_net_movement, round(moved * 100 / g, 2) AS bank_net_pct, round(pending, 2) AS pending_payouts,
  round(cash - moved, 2) AS reconciliation_gap, round((cash - moved) * 100 / g, 2) AS reconciliation_gap_pct
FROM f
