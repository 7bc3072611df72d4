-- Orders refunded in the last 7 days that the returns log doesn't have.
-- uses: orders_ingest, refund_extraction
WITH clock AS (SELECT CAST(max(created_at) AT TIME ZONE 'UTC' AS TIMESTAMP) AS as_of FROM shop_orders), n AS (SELECT CAST(id AS VARCHAR) AS order_id, cancelled_at, nullif(concat_ws(' ', customer.first_name, customer.last_name), '') AS customer_name, shipping_address.country AS country
  FROM shop_orders QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1)
SELECT order_name, customer_name, n.country AS shipping_country_name, refund_amount_gbp, financial_status, CAST(refunded_at AT TIME ZONE 'UTC' AS DATE) AS refund_date
FROM orders_ingest JOIN refund_extraction USING (order_id) JOIN n USING (order_id) CROSS JOIN clock
WHERE financial_status IN ('refunded', 'partially_refunded') AND refunded_at AT TIME ZONE 'UTC' BETWEEN as_of - INTERVAL 7 DAY AND as_of
  AND order_id NOT IN (SELECT CAST(order_id AS VARCHAR) FROM return_log WHERE order_id IS NOT NULL)
