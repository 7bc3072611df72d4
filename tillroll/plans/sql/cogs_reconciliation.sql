-- Cost of goods per order from its matched provider sub-orders (gelato: digits of the reference equal the
-- digits of the order name; printify: reference equals the name).  Gelato's first sub-order (created_at,
-- then provider_order_id) decides: pending_approval estimates revenue x 0.421, a terminal state gives 0,
-- else the sum over placed non-terminal sub-orders is final.  Without gelato, the newest printify
-- sub-order's cost (0 when cancelled).  Unmatched or locked orders keep the first load's values.
-- uses: orders_ingest, fulfilment_ingest
WITH subs AS (
  SELECT f.provider, f.provider_order_id, f.fulfilment_status, f.cogs_gbp_incl_vat, f.order_placed_at AS created_at,
    u.updated_at, lower(f.fulfilment_status) AS st,
    CASE WHEN f.provider = 'gelato' THEN nullif(regexp_replace(f.order_reference, '[^0-9]', '', 'g'), '')
         ELSE f.order_reference END AS match_key
  FROM fulfilment_ingest f
  JOIN (SELECT provider, provider_order_id, max(updated_at) AS updated_at FROM fulfilment_orders
        GROUP BY provider, provider_order_id) u
    ON u.provider = f.provider AND u.provider_order_id IS NOT DISTINCT FROM f.provider_order_id
), keys AS (
  SELECT order_id, 'gelato' AS provider, nullif(regexp_replace(order_name, '[^0-9]', '', 'g'), '') AS match_key
  FROM orders_ingest
  UNION ALL
  SELECT order_id, 'printify', order_name FROM orders_ingest
), m AS (
  SELECT k.order_id, s.* EXCLUDE (match_key) FROM keys k JOIN subs s ON s.provider = k.provider AND s.match_key = k.match_key
), g AS (
  SELECT order_id, st AS g_status, provider_order_id AS g_id FROM m WHERE provider = 'gelato'
  QUALIFY row_number() OVER (PARTITION BY order_id
                             ORDER BY created_at ASC NULLS FIRST, provider_order_id ASC NULLS FIRST) = 1
), gs AS (
  SELECT order_id, sum(cogs_gbp_incl_vat) FILTER (
      WHERE st <> 'pending_approval' AND st NOT IN ('cancelled', 'canceled', 'returned', 'not_connected')) AS g_sum
  FROM m WHERE provider = 'gelato' GROUP BY order_id
), p AS (
  SELECT order_id, st AS p_status, provider_order_id AS p_id, cogs_gbp_incl_vat AS p_cogs FROM m
  WHERE provider <> 'gelato'
  QUALIFY row_number() OVER (PARTITION BY order_id
                             ORDER BY updated_at DESC NULLS LAST, provider_order_id DESC NULLS LAST) = 1
), j AS (
  SELECT o.order_id, o.revenue_gbp, o.cogs_gbp, o.cogs_status, o.fulfillment_match_status,
    (g.order_id IS NOT NULL) AS has_g, (p.order_id IS NOT NULL) AS has_p,
    g.g_status, g.g_id, gs.g_sum, p.p_status, p.p_id, p.p_cogs,
    (g.order_id IS NOT NULL OR p.order_id IS NOT NULL) AND NOT coalesce(o.override_flag, false) AS change
  FROM orders_ingest o
  LEFT JOIN g ON g.order_id = o.order_id LEFT JOIN gs ON gs.order_id = o.order_id
  LEFT JOIN p ON p.order_id = o.order_id
)
SELECT order_id,
  CAST(CASE WHEN NOT change THEN cogs_gbp
    WHEN has_g AND g_status = 'pending_approval' THEN round(revenue_gbp * 0.421, 2)
    WHEN has_g AND g_status IN ('cancelled', 'canceled', 'returned', 'not_connected') THEN 0
    WHEN has_g THEN coalesce(g_sum, 0)
    WHEN p_status IN ('canceled', 'cancelled') THEN 0
    ELSE p_cogs END AS DECIMAL(18,4)) AS cogs_gbp,
  CASE WHEN NOT change THEN cogs_status
    WHEN has_g AND g_status = 'pending_approval' THEN 'estimated'
    WHEN has_g AND g_status IN ('cancelled', 'canceled', 'returned', 'not_connected') THEN 'cancelled'
    WHEN has_g THEN 'final'
    WHEN p_status IN ('canceled', 'cancelled') THEN 'cancelled'
    ELSE 'final' END AS cogs_status,
  CASE WHEN change THEN 'matched' ELSE fulfillment_match_status END AS fulfillment_match_status,
  CASE WHEN change THEN CASE WHEN has_g THEN 'gelato' ELSE 'printify' END END AS fulfillment_provider,
  CASE WHEN change THEN CASE WHEN has_g THEN g_id ELSE p_id END END AS fulfillment_order_id
FROM j
