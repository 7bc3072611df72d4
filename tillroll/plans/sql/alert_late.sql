-- Every late delivery.
-- uses: fulfilment_status, fulfilment_ingest
WITH clock AS (SELECT CAST(max(created_at) AT TIME ZONE 'UTC' AS TIMESTAMP) AS as_of FROM shop_orders)
SELECT s.order_name, s.provider, s.provider_order_id, f.tracking_number, f.carrier, CAST(floor(epoch(as_of - s.dispatched_at) / 86400) AS INTEGER) AS days_since_dispatch
FROM fulfilment_status s JOIN fulfilment_ingest f USING (provider, provider_order_id) CROSS JOIN clock WHERE s.is_late
