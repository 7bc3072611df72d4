-- Successful refund transactions of each order's newest version, summed in shop currency (GBP) in
-- total and by gateway; the first refund dates it; foreign-currency-only refunds are flagged.
WITH o AS (
  SELECT id, refunds FROM shop_orders
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1
), x AS (
  SELECT CAST(id AS VARCHAR) AS order_id, refunds[1].processed_at AS refunded_at,
    list_filter(flatten(list_transform(coalesce(refunds, []), lambda r: coalesce(r.transactions, []))),
                lambda t: t.kind = 'refund' AND t.status = 'success') AS txns
  FROM o
), y AS (
  SELECT *, list_filter(txns, lambda t: t.currency = 'GBP') AS gbp FROM x
), g AS (
  SELECT order_id, gateway, sum(amount) AS amount
  FROM (SELECT order_id, coalesce(t.gateway, 'unknown') AS gateway,
          coalesce(TRY_CAST(t.amount AS DECIMAL(18,4)), 0) AS amount
        FROM (SELECT order_id, unnest(gbp) AS t FROM y))
  GROUP BY ALL
), m AS (
  SELECT order_id, map_from_entries(list(struct_pack(k := gateway, v := CAST(amount AS DECIMAL(18,4))))) AS by_gateway
  FROM g GROUP BY ALL
)
SELECT y.order_id,
  CAST(coalesce(list_sum(list_transform(y.gbp, lambda t: coalesce(TRY_CAST(t.amount AS DECIMAL(18,4)), 0))), 0) AS DECIMAL(18,4))
    AS refund_amount_gbp,
  CASE WHEN len(y.gbp) > 0 THEN m.by_gateway END AS refund_by_gateway,
  y.refunded_at,
  coalesce(len(y.txns) > 0 AND len(y.gbp) = 0, false) AS foreign_only
FROM y LEFT JOIN m USING (order_id)
