-- Records that break a declared key or reference, one row for each rule they break.
-- uses: orders_ingest, line_items_ingest, order_transactions_ingest, payouts_ingest, fulfilment_ingest, customers_sync, catalogue_sync
WITH f AS (
  SELECT provider, provider_order_id, CASE WHEN provider = 'gelato' THEN nullif(regexp_replace(order_reference, '[^0-9]', '', 'g'), '') ELSE order_reference END AS k
  FROM fulfilment_ingest
), r AS (
  SELECT CAST(return_id AS VARCHAR) AS id, CAST(order_id AS VARCHAR) AS order_id, status, reason, date_resolved,
    TRY_STRPTIME(date_reported, '%Y-%m-%d') AS reported, TRY_STRPTIME(date_resolved, '%Y-%m-%d') AS resolved
  FROM return_log
)
SELECT 'line_items' AS table_name, line_item_id AS record_key, 'unknown_order' AS rule FROM line_items_ingest
WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM orders_ingest)
UNION ALL SELECT 'order_transactions', transaction_id, 'unknown_order' FROM order_transactions_ingest
WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM orders_ingest)
UNION ALL SELECT 'payout_lines', line_id, 'unknown_order' FROM payouts_ingest
WHERE source_order_id IS NOT NULL AND source_order_id NOT IN (SELECT order_id FROM orders_ingest)
UNION ALL SELECT 'returns', id, 'unknown_order' FROM r WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM orders_ingest)
UNION ALL SELECT 'fulfilments', provider || ':' || provider_order_id, 'unknown_order' FROM f
WHERE NOT EXISTS (SELECT 1 FROM orders_ingest o WHERE f.k = CASE WHEN f.provider = 'gelato' THEN regexp_replace(o.order_name, '[^0-9]', '', 'g') ELSE o.order_name END)
UNION ALL SELECT 'line_items', line_item_id, 'unknown_variant' FROM line_items_ingest l
WHERE NOT EXISTS (SELECT 1 FROM catalogue_sync c WHERE c.product_id = l.product_id AND c.variant_id = l.variant_id AND c.brand_id = l.brand_id)
UNION ALL SELECT 'customers', brand_id || ':' || customer_id, 'duplicate_email' FROM customers_sync
WHERE customer_email IS NOT NULL QUALIFY count(*) OVER (PARTITION BY brand_id, customer_email) > 1
UNION ALL SELECT 'returns', id, 'bad_dates' FROM r
WHERE reported IS NULL OR (date_resolved IS NOT NULL AND resolved IS NULL) OR resolved < reported
UNION ALL SELECT 'returns', id, 'bad_value' FROM r
WHERE coalesce(status NOT IN ('open', 'in_progress', 'done'), true)
  OR reason NOT IN ('changed_mind', 'shipping_issue', 'wrong_item', 'wrong_size', 'print_quality', 'goodwill', 'discount')
