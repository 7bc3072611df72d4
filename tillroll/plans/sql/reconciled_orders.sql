-- Orders with what each reconciliation finds for them.
-- uses: orders_ingest, gateway_fee_estimate, payout_fee_settlement, paypal_fee_reconciliation, klarna_fee_reconciliation, cogs_reconciliation, refund_extraction, new_customer_flags
SELECT order_id, o.revenue_gbp, o.financial_status, g.primary_gateway, f.shopify_fee_gbp, f.fee_source, p.paypal_fee_amount, k.klarna_fee_gbp,
  coalesce(f.shopify_fee_gbp, 0) + coalesce(p.paypal_fee_amount, 0) + coalesce(k.klarna_fee_gbp, 0) AS total_payment_fees, c.cogs_gbp, c.cogs_status,
  r.refund_amount_gbp, n.is_new_customer
FROM orders_ingest o JOIN gateway_fee_estimate g USING (order_id) JOIN payout_fee_settlement f USING (order_id) JOIN cogs_reconciliation c USING (order_id)
JOIN refund_extraction r USING (order_id) JOIN new_customer_flags n USING (order_id) LEFT JOIN paypal_fee_reconciliation p USING (order_id) LEFT JOIN klarna_fee_reconciliation k USING (order_id)
