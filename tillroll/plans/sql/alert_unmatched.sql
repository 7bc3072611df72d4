-- Orders without a provider order after 48 hours.
-- uses: orders_ingest, cogs_reconciliation
WITH clock AS (SELECT CAST(max(created_at) AT TIME ZONE 'UTC' AS TIMESTAMP) AS as_of FROM shop_orders)
SELECT order_name, revenue_gbp, CAST(created_at AS DATE) AS order_date FROM orders_ingest o JOIN cogs_reconciliation c USING (order_id) CROSS JOIN clock
WHERE c.fulfillment_match_status = 'unmatched' AND created_at < as_of - INTERVAL 48 HOUR
