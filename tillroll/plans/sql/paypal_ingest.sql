-- Wallet transactions: absolute fee, net = amount + signed fee; latest initiated_at per id.
WITH p AS (
  SELECT * FROM wallet_transactions WHERE provider = 'paypal'
  QUALIFY row_number() OVER (PARTITION BY transaction_id
    ORDER BY initiated_at DESC, status DESC, event_code DESC, amount DESC, fee DESC) = 1
)
SELECT transaction_id, invoice_id AS shopify_order_id, event_code AS transaction_type,
  status AS transaction_status, currency, TRY_CAST(amount AS DECIMAL(18,4)) AS transaction_amount,
  CAST(abs(TRY_CAST(fee AS DECIMAL(18,4))) AS DECIMAL(18,4)) AS paypal_fee,
  CAST(CASE WHEN TRY_CAST(fee AS DECIMAL(18,4)) IS NULL THEN TRY_CAST(amount AS DECIMAL(18,4))
       ELSE TRY_CAST(amount AS DECIMAL(18,4)) + TRY_CAST(fee AS DECIMAL(18,4)) END AS DECIMAL(18,4)) AS net_amount,
  CAST(initiated_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS transaction_initiated
FROM p
