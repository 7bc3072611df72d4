-- One row per payment event; the newest order version's copy wins.
WITH t AS (
  SELECT id AS oid, updated_at, unnest(transactions) AS t FROM shop_orders
), x AS (
  SELECT CAST(t.id AS VARCHAR) AS transaction_id, CAST(oid AS VARCHAR) AS order_id, t.kind AS kind,
    t.gateway AS gateway, t.status AS status, t."authorization" AS authorization_code,
    TRY_CAST(t.amount AS DECIMAL(18,4)) AS amount, t.currency AS currency,
    CAST(coalesce(t.processed_at, t.created_at) AT TIME ZONE 'UTC' AS TIMESTAMP) AS processed_at,
    t.receipt AS receipt, updated_at
  FROM t
)
SELECT transaction_id, order_id, kind, gateway, status, authorization_code, amount, currency, processed_at, receipt
FROM x
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY updated_at DESC, order_id DESC) = 1
