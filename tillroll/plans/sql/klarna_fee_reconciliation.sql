-- Pay-later fees shared out by revenue, through the payment id in the receipts of the order's payments.
-- uses: orders_ingest, order_transactions_ingest, klarna_ingest
WITH l AS (
  SELECT DISTINCT order_id, receipt::JSON ->> '$.payment_id' AS payment_id FROM order_transactions_ingest WHERE gateway = 'Klarna' AND kind IN ('sale', 'capture')
), s AS (
  SELECT order_id, sum(amount) FILTER (WHERE type = 'SALE') AS sales, coalesce(sum(amount) FILTER (WHERE type = 'FEE'), 0) AS fees
  FROM l JOIN klarna_ingest k ON k.merchant_reference2 = l.payment_id GROUP BY ALL
)
SELECT order_id, round(abs(fees)::DOUBLE * revenue_gbp::DOUBLE / sales::DOUBLE, 4) AS klarna_fee_gbp FROM s JOIN orders_ingest USING (order_id) WHERE sales > 0
