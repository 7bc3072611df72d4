-- Wallet fee and net in order currency, through the authorisation code of the order's payment.
-- uses: orders_ingest, order_transactions_ingest, paypal_ingest
WITH b AS (
  SELECT t.order_id, p.* FROM order_transactions_ingest t JOIN paypal_ingest p ON p.transaction_id = t.authorization_code
  WHERE t.gateway = 'paypal' AND t.kind IN ('sale', 'capture') AND p.transaction_type = 'T0006' AND p.transaction_status = 'S' AND p.transaction_amount > 0
  QUALIFY row_number() OVER (PARTITION BY t.order_id ORDER BY p.transaction_id DESC) = 1
)
SELECT order_id, transaction_id AS paypal_transaction_id, round(paypal_fee::DOUBLE * revenue_gbp::DOUBLE / transaction_amount::DOUBLE, 4) AS paypal_fee_amount,
  round(net_amount::DOUBLE * revenue_gbp::DOUBLE / transaction_amount::DOUBLE, 4) AS paypal_settle_amount
FROM b JOIN orders_ingest USING (order_id)
