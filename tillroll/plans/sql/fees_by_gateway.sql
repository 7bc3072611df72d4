-- Card-processor fees of kept orders by primary gateway.
-- uses: orders_ingest, gateway_fee_estimate, payout_fee_settlement
SELECT primary_gateway AS payment_gateway, count(*) AS orders, round(sum(revenue_gbp), 2) AS gross_revenue, round(sum(f.shopify_fee_gbp), 2) AS total_fees,
  round(avg(f.shopify_fee_pct::DOUBLE), 4) AS avg_fee_pct, round(sum(revenue_gbp)::DOUBLE / count(revenue_gbp), 2) AS avg_order_value
FROM orders_ingest JOIN gateway_fee_estimate g USING (order_id) JOIN payout_fee_settlement f USING (order_id)
WHERE financial_status NOT IN ('voided', 'refunded') AND f.shopify_fee_gbp IS NOT NULL AND primary_gateway <> '' GROUP BY ALL
