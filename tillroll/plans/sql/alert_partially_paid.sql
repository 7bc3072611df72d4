-- Orders with an outstanding balance.
-- uses: orders_ingest
WITH n AS (SELECT CAST(id AS VARCHAR) AS order_id, cancelled_at, nullif(concat_ws(' ', customer.first_name, customer.last_name), '') AS customer_name, shipping_address.country AS country
  FROM shop_orders QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1)
SELECT order_name, customer_name, revenue_gbp, CAST(created_at AS DATE) AS order_date FROM orders_ingest JOIN n USING (order_id) WHERE financial_status = 'partially_paid'
