-- One status per order and matched provider order, and whether it is over 7 whole days on its way.
-- uses: orders_ingest, cogs_reconciliation, fulfilment_ingest
WITH clock AS (SELECT CAST(max(created_at) AT TIME ZONE 'UTC' AS TIMESTAMP) AS as_of FROM shop_orders), n AS (SELECT CAST(id AS VARCHAR) AS order_id, cancelled_at, nullif(concat_ws(' ', customer.first_name, customer.last_name), '') AS customer_name, shipping_address.country AS country
  FROM shop_orders QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1), m AS (
  SELECT o.order_id, f.* FROM orders_ingest o JOIN fulfilment_ingest f
    ON CASE WHEN f.provider = 'gelato' THEN nullif(regexp_replace(f.order_reference, '[^0-9]', '', 'g'), '') = nullif(regexp_replace(o.order_name, '[^0-9]', '', 'g'), '')
       ELSE f.order_reference = o.order_name END
), j AS (
  SELECT o.order_name, o.financial_status, c.fulfillment_match_status, n.cancelled_at, m.* EXCLUDE (order_id), o.order_id, coalesce(m.is_cancelled, false) AS gone,
    m.delivered_at IS NOT NULL OR coalesce(m.fulfilment_status IN ('delivered', 'fulfilled', 'shipment_delivered'), false) AS arrived,
    CAST(trunc(epoch(as_of - m.dispatched_at) / 86400) AS INTEGER) AS days
  FROM orders_ingest o JOIN cogs_reconciliation c USING (order_id) JOIN n USING (order_id) CROSS JOIN clock LEFT JOIN m ON m.order_id = o.order_id
)
SELECT order_id, order_name, provider, provider_order_id, fulfilment_status, dispatched_at, delivered_at,
  CASE WHEN NOT arrived AND cancelled_at IS NULL THEN days END AS days_since_dispatch,
  cancelled_at IS NULL AND coalesce(financial_status NOT IN ('refunded', 'voided'), true) AND NOT gone AND NOT arrived AND coalesce(days > 7, false) AS is_late,
  CASE WHEN cancelled_at IS NOT NULL OR gone THEN 'cancelled' WHEN fulfilment_status = 'returned_resolved' THEN 'returned_resolved' WHEN arrived THEN 'delivered'
    WHEN dispatched_at IS NOT NULL THEN 'in_transit' WHEN fulfilment_status IN ('in_production', 'printed', 'passed', 'pending_approval') THEN fulfilment_status
    WHEN fulfilment_status = 'sent_to_production' THEN 'in_production' WHEN fulfillment_match_status = 'unmatched' THEN 'unmatched' ELSE coalesce(fulfilment_status, 'unknown') END AS status_summary,
  CASE WHEN provider IS NOT NULL THEN false END AS override_flag
FROM j
