-- Late deliveries that aren't locked, or one row that says there are none.
-- uses: fulfilment_status, fulfilment_ingest
WITH clock AS (SELECT CAST(max(created_at) AT TIME ZONE 'UTC' AS TIMESTAMP) AS as_of FROM shop_orders), r AS (
  SELECT s.order_name, s.provider, f.tracking_number, f.carrier, s.dispatched_at, CAST(floor(epoch(as_of - s.dispatched_at) / 86400) AS INTEGER) AS days_since_dispatch
  FROM fulfilment_status s JOIN fulfilment_ingest f USING (provider, provider_order_id) CROSS JOIN clock WHERE s.is_late AND s.override_flag IS DISTINCT FROM true
)
SELECT * FROM r UNION ALL SELECT 'none', NULL, NULL, NULL, NULL, NULL WHERE NOT EXISTS (SELECT 1 FROM r)
