-- Pay-later settlement rows under (capture or order id, type, detailed type); latest initiated_at wins.
WITH k AS (
  SELECT * FROM wallet_transactions WHERE provider = 'klarna'
  QUALIFY row_number() OVER (PARTITION BY coalesce(transaction_id, klarna_order_id), event_code, detailed_type
    ORDER BY initiated_at DESC, amount DESC, currency DESC, payment_reference DESC) = 1
)
SELECT transaction_id AS capture_id, klarna_order_id, event_code AS type, detailed_type,
  TRY_CAST(amount AS DECIMAL(18,4)) AS amount, currency AS currency_code,
  CAST(initiated_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS sale_date, merchant_reference1, merchant_reference2,
  payment_reference
FROM k
