-- Hours from placing a provider order to dispatch and to delivery, rounded half up to 2 places
-- with exact integer arithmetic on microseconds.
-- uses: fulfilment_ingest
WITH d AS (
  SELECT provider, provider_order_id,
    epoch_us(dispatched_at) - epoch_us(order_placed_at) AS to_dispatch,
    epoch_us(delivered_at) - epoch_us(order_placed_at) AS to_delivery
  FROM fulfilment_ingest
)
SELECT provider, provider_order_id,
  CAST(sign(to_dispatch) * ((abs(to_dispatch) * 200 + 3600000000) // 7200000000) * 0.01 AS DECIMAL(18,4)) AS hours_to_dispatch,
  CAST(sign(to_delivery) * ((abs(to_delivery) * 200 + 3600000000) // 7200000000) * 0.01 AS DECIMAL(18,4)) AS hours_to_delivery
FROM d
