-- Primary gateway and estimated card fee per order, from its newest landed version.
WITH newest AS (
  SELECT * FROM shop_orders
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1
), g AS (
  SELECT CAST(id AS VARCHAR) AS order_id, array_to_string(payment_gateway_names, ',') AS payment_gateway, total_price
  FROM newest
)
SELECT order_id, payment_gateway,
  CASE WHEN lower(payment_gateway) LIKE '%klarna%' THEN 'klarna'
       WHEN lower(payment_gateway) LIKE '%paypal%' THEN 'paypal'
       WHEN lower(payment_gateway) LIKE '%shopify_payments%' THEN 'shopify_payments'
       WHEN lower(payment_gateway) LIKE '%manual%' THEN 'manual'
       ELSE payment_gateway END AS primary_gateway,
  CASE WHEN payment_gateway = 'shopify_payments'
       THEN CAST(round(TRY_CAST(total_price AS DECIMAL(18,4)) * 0.017 + 0.25, 4) AS DECIMAL(18,4)) END AS shopify_fee_gbp,
  CASE WHEN payment_gateway = 'shopify_payments' THEN CAST(1.7 AS DECIMAL(18,4)) END AS shopify_fee_pct
FROM g
