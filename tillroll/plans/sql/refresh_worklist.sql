-- What an incremental run has to fetch again.
-- uses: orders_ingest, fulfilment_ingest, order_transactions_ingest, ad_products_ingest
WITH clock AS (SELECT CAST(max(created_at) AT TIME ZONE 'UTC' AS TIMESTAMP) AS as_of FROM shop_orders), o AS (SELECT *, as_of FROM orders_ingest, clock)
SELECT 'cogs' AS kind, order_id AS key FROM o WHERE fulfillment_match_status = 'unmatched' OR created_at >= as_of - INTERVAL 7 DAY
UNION SELECT 'tracking', provider_order_id FROM fulfilment_ingest f JOIN o ON o.created_at >= as_of - INTERVAL 60 DAY AND CASE WHEN f.provider = 'gelato'
    THEN nullif(regexp_replace(f.order_reference, '[^0-9]', '', 'g'), '') = nullif(regexp_replace(o.order_name, '[^0-9]', '', 'g'), '') ELSE f.order_reference = o.order_name END
  WHERE delivered_at IS NULL AND NOT is_cancelled AND lower(fulfilment_status) <> 'delivered'
UNION SELECT 'transactions', order_id FROM o WHERE order_id NOT IN (SELECT order_id FROM order_transactions_ingest)
UNION SELECT 'ad_day', date || ':' || ad_id FROM ad_products_ingest GROUP BY date, ad_id HAVING sum(spend_gbp) > 0 AND count(*) FILTER (WHERE resolution = 'meta_catalog') = 0
