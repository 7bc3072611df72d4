-- Returns by brand, month and reason; unreadable amounts count as 0, unreadable dates have no month.
-- The share is of revenue of orders neither voided nor refunded, by London month.
-- uses: orders_ingest
WITH r AS (
  SELECT brand_id, date_trunc('month', TRY_STRPTIME(date_reported, '%Y-%m-%d'))::DATE AS month,
    coalesce(nullif(trim(reason), ''), 'unknown') AS reason, is_exchange,
    coalesce(TRY_CAST(refund_amount AS DECIMAL(18,4)), 0) AS refund, coalesce(TRY_CAST(wallet_credit AS DECIMAL(18,4)), 0) AS credit,
    coalesce(TRY_CAST(reorder_cost AS DECIMAL(18,4)), 0) AS reorder, coalesce(TRY_CAST(handling_cost AS DECIMAL(18,4)), 0) AS handling
  FROM return_log
), c AS (
  SELECT brand_id, month, reason, count(*) AS returns, count(*) FILTER (WHERE is_exchange) AS exchanges, sum(refund) AS refunds,
    sum(credit) AS wallet_credit, sum(reorder) AS reorder_cost, sum(handling) AS handling_cost, sum(refund - credit + reorder + handling) AS net_cost
  FROM r GROUP BY ALL
), v AS (
  SELECT brand_id, date_trunc('month', created_at AT TIME ZONE 'UTC' AT TIME ZONE 'Europe/London')::DATE AS month, sum(revenue_gbp) AS revenue
  FROM orders_ingest WHERE financial_status NOT IN ('voided', 'refunded') GROUP BY ALL
)
SELECT c.*, CASE WHEN revenue <> 0 THEN round(CAST(net_cost AS DOUBLE) * 100 / CAST(revenue AS DOUBLE), 2) END AS net_cost_pct
FROM c LEFT JOIN v USING (brand_id, month)
