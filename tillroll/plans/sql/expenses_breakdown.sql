-- Overheads of this London month and the two before: in total, by category and by merchant.
-- uses: card_statement_ingest, bank_ingest, orders_ingest
WITH clock AS (SELECT CAST(max(created_at) AT TIME ZONE 'UTC' AS TIMESTAMP) AS as_of FROM shop_orders), first AS (SELECT CAST(date_trunc('month', (as_of AT TIME ZONE 'UTC' AT TIME ZONE 'Europe/London')) AS DATE) AS this FROM clock), e AS (
  SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month, our_category AS category, coalesce(merchant_name, description) AS merchant,
    CASE WHEN transaction_type = 'credit' THEN -abs(amount_gbp) ELSE amount_gbp END AS amount
  FROM card_statement_ingest WHERE transaction_type <> 'payment' AND our_category NOT IN ('CARD_REPAYMENT', 'DRAWINGS', 'ADS_META', 'FULFILMENT', 'AMEX_PAYMENT_RECEIVED')
  UNION ALL
  SELECT CAST(date_trunc('month', (created_at AT TIME ZONE 'UTC' AT TIME ZONE 'Europe/London')) AS DATE), our_category, coalesce(merchant_name, counterparty_name, description), abs(amount_gbp)
  FROM bank_ingest WHERE amount_gbp < 0 AND our_category NOT IN ('Income', 'CARD_REPAYMENT', 'DRAWINGS', 'Tax')
), g AS (
  SELECT month, CASE WHEN grouping(category) = 1 THEN 'total' WHEN grouping(merchant) = 1 THEN 'category' ELSE 'merchant' END AS level, category, merchant, sum(amount) AS amount_gbp
  FROM e, first WHERE month BETWEEN this - INTERVAL 2 MONTH AND this GROUP BY GROUPING SETS ((month), (month, category), (month, category, merchant))
), r AS (
  SELECT CAST(date_trunc('month', (created_at AT TIME ZONE 'UTC' AT TIME ZONE 'Europe/London')) AS DATE) AS month, sum(revenue_gbp) AS revenue FROM orders_ingest WHERE financial_status NOT IN ('voided', 'refunded') GROUP BY ALL
)
SELECT g.*, CASE WHEN revenue <> 0 THEN round(amount_gbp::DOUBLE * 100 / revenue::DOUBLE, 2) END AS pct_of_revenue FROM g LEFT JOIN r USING (month)
