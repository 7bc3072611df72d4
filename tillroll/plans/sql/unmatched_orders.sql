-- Orders without a provider order after 48 hours that aren't cancelled, or one row that says there are none.
-- uses: orders_ingest, cogs_reconciliation
WITH clock AS (SELECT CAST(max(created_at) AT TIME ZONE 'UTC' AS TIMESTAMP) AS as_of FROM shop_orders), n AS (SELECT CAST(id AS VARCHAR) AS order_id, cancelled_at, nullif(concat_ws(' ', customer.first_name, customer.last_name), '') AS customer_name, shipping_address.country AS country
  FROM shop_orders QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1), r AS (
  SELECT order_name, created_at, revenue_gbp, CAST(floor(epoch(as_of - created_at) / 3600) AS INTEGER) AS hours_waiting
  FROM orders_ingest o JOIN cogs_reconciliation c USING (order_id) JOIN n USING (order_id) CROSS JOIN clock
  WHERE c.fulfillment_match_status = 'unmatched' AND created_at < as_of - INTERVAL 48 HOUR AND n.cancelled_at IS NULL
)
SELECT * FROM r UNION ALL SELECT 'none', NULL, NULL, NULL WHERE NOT EXISTS (SELECT 1 FROM r)
