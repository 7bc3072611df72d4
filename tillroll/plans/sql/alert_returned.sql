-- Provider shipments that came back, dispatched within 60 days.
-- uses: fulfilment_status, fulfilment_ingest
WITH clock AS (SELECT CAST(max(created_at) AT TIME ZONE 'UTC' AS TIMESTAMP) AS as_of FROM shop_orders), n AS (SELECT CAST(id AS VARCHAR) AS order_id, cancelled_at, nullif(concat_ws(' ', customer.first_name, customer.last_name), '') AS customer_name, shipping_address.country AS country
  FROM shop_orders QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1)
SELECT s.provider_order_id, s.order_name, n.country AS shipping_country_name, f.tracking_number, f.carrier, CAST(s.dispatched_at AS DATE) AS dispatch_date
FROM fulfilment_status s JOIN n USING (order_id) JOIN fulfilment_ingest f USING (provider, provider_order_id) CROSS JOIN clock
WHERE s.provider = 'gelato' AND s.fulfilment_status = 'returned' AND s.dispatched_at >= as_of - INTERVAL 60 DAY
