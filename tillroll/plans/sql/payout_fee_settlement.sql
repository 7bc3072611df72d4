-- The fee of an order's charge line replaces the estimate; of several charged lines the last by id counts.
-- uses: orders_ingest, gateway_fee_estimate, payouts_ingest
WITH p AS (
  SELECT source_order_id AS order_id, arg_max(fee, CAST(line_id AS BIGINT)) AS fee FROM payouts_ingest
  WHERE source_type = 'charge' AND fee > 0 AND source_order_id IS NOT NULL GROUP BY ALL
)
SELECT order_id, coalesce(p.fee, g.shopify_fee_gbp) AS shopify_fee_gbp,
  CASE WHEN p.fee IS NULL THEN g.shopify_fee_pct WHEN o.revenue_gbp <> 0 THEN round(p.fee::DOUBLE * 100 / o.revenue_gbp::DOUBLE, 4) END AS shopify_fee_pct,
  CASE WHEN p.fee IS NOT NULL THEN 'settled' WHEN g.shopify_fee_gbp IS NOT NULL THEN 'estimated' END AS fee_source
FROM orders_ingest o JOIN gateway_fee_estimate g USING (order_id) LEFT JOIN p USING (order_id)
