-- Payout balance lines (copies once) with the storefront order name attached.
WITH l AS (
  SELECT * FROM payout_lines QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY processed_at DESC) = 1
), newest AS (
  SELECT id, name FROM shop_orders
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1
)
SELECT CAST(line_id AS VARCHAR) AS line_id, CAST(payout_id AS VARCHAR) AS payout_id,
  TRY_CAST(payout_date AS DATE) AS payout_date, payout_status, type AS source_type,
  CAST(source_order_id AS VARCHAR) AS source_order_id, newest.name AS order_name,
  TRY_CAST(amount AS DECIMAL(18,4)) AS amount, TRY_CAST(fee AS DECIMAL(18,4)) AS fee,
  TRY_CAST(net AS DECIMAL(18,4)) AS net
FROM l LEFT JOIN newest ON newest.id = l.source_order_id
