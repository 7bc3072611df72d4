-- Orders and revenue of closed months as known when the books closed, on the fourth of the next month, and now
-- (when the newest order was created).  Versions that break a rule leave their order out.
-- uses: landed_orders_validation
WITH v AS (
  SELECT CAST(id AS VARCHAR) AS order_id, brand_id, CAST(updated_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS updated_at, financial_status,
    TRY_CAST(total_price AS DECIMAL(18,4)) AS revenue,
    coalesce(list_sum(list_transform(list_filter(flatten(list_transform(coalesce(refunds, []), lambda r: coalesce(r.transactions, []))),
      lambda t: t.kind = 'refund' AND t.status = 'success' AND t.currency = 'GBP'), lambda t: coalesce(TRY_CAST(t.amount AS DECIMAL(18,4)), 0))), 0) AS refunds,
    date_trunc('month', created_at AT TIME ZONE 'Europe/London')::DATE AS month
  FROM shop_orders
), c AS (
  SELECT *, CAST((month + INTERVAL 1 MONTH + INTERVAL 3 DAY) AT TIME ZONE 'Europe/London' AT TIME ZONE 'UTC' AS TIMESTAMP) AS close FROM v
), t AS (
  SELECT 'closed' AS state, month, close AS until FROM c GROUP BY ALL
  UNION ALL SELECT 'now', month, (SELECT max(created_at) AT TIME ZONE 'UTC' FROM shop_orders) FROM c GROUP BY ALL
), n AS (
  SELECT state, c.* FROM c JOIN t ON t.month = c.month AND c.updated_at < t.until
  WHERE c.close <= (SELECT max(created_at) AT TIME ZONE 'UTC' FROM shop_orders)
  QUALIFY row_number() OVER (PARTITION BY state, order_id ORDER BY c.updated_at DESC) = 1
), k AS (
  SELECT n.*, financial_status NOT IN ('voided', 'refunded') AS valid
  FROM n ANTI JOIN landed_orders_validation b ON b.order_id = n.order_id AND b.updated_at = n.updated_at
), o AS (
  SELECT brand_id, month, order_id, bool_or(state = 'closed') AS was_there, bool_or(state = 'closed' AND valid) AS was, bool_or(state = 'now' AND valid) AS is_now,
    sum(CASE WHEN state = 'closed' AND valid THEN revenue ELSE 0 END) AS r1, sum(CASE WHEN state = 'closed' AND valid THEN refunds ELSE 0 END) AS f1,
    sum(CASE WHEN state = 'now' AND valid THEN revenue ELSE 0 END) AS r2, sum(CASE WHEN state = 'now' AND valid THEN refunds ELSE 0 END) AS f2
  FROM k GROUP BY ALL
)
SELECT brand_id, month, count(*) FILTER (WHERE was) AS orders_closed, sum(r1) AS revenue_closed, sum(f1) AS refunds_closed, sum(r1 - f1) AS net_closed,
  count(*) FILTER (WHERE is_now) AS orders_now, sum(r2) AS revenue_now, sum(f2) AS refunds_now, sum(r2 - f2) AS net_now,
  count(*) FILTER (WHERE is_now AND NOT was_there) AS late_orders, count(*) FILTER (WHERE was AND NOT is_now) AS lost_orders, sum(r2 - f2 - r1 + f1) AS net_change
FROM o GROUP BY ALL
