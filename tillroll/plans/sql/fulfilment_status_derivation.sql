-- Storefront fulfilment status from the fulfilment records of the newest version.
WITH newest AS (
  SELECT * FROM shop_orders
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1
)
SELECT CAST(id AS VARCHAR) AS order_id,
  CASE WHEN len(fulfillments) > 0
        AND len(list_filter(fulfillments, lambda f: coalesce(f.status = 'success', false))) = len(fulfillments)
       THEN 'fulfilled'
       WHEN len(fulfillments) > 0
        AND len(list_filter(fulfillments, lambda f: coalesce(f.status = 'success', false))) > 0
       THEN 'partial'
       WHEN fulfillment_status IS NULL OR fulfillment_status = '' THEN 'unfulfilled'
       ELSE fulfillment_status END AS shopify_fulfillment_status
FROM newest
