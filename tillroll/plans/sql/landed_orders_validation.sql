-- Landed order versions (copies once) that break a rule, with the broken rules in order.
WITH d AS (
  SELECT * FROM shop_orders
  QUALIFY row_number() OVER (PARTITION BY id, updated_at ORDER BY id) = 1
), r AS (
  SELECT CAST(id AS VARCHAR) AS order_id, CAST(updated_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS updated_at,
    list_filter([
      CASE WHEN TRY_CAST(total_price AS DECIMAL(18,4)) IS NULL THEN 'bad_total' END,
      CASE WHEN financial_status IS NULL OR financial_status NOT IN
        ('paid', 'pending', 'authorized', 'partially_paid', 'partially_refunded', 'refunded', 'voided')
        THEN 'bad_status' END,
      CASE WHEN len(list_filter(line_items, lambda l: l.product_id IS NULL OR l.variant_id IS NULL)) > 0
        THEN 'line_without_product' END,
      CASE WHEN len(list_filter(line_items, lambda l: coalesce(l.quantity < 1, true)
                                 OR TRY_CAST(l.price AS DECIMAL(18,4)) IS NULL)) > 0 THEN 'bad_line' END,
      CASE WHEN updated_at < created_at THEN 'bad_times' END
    ], lambda x: x IS NOT NULL) AS reasons
  FROM d
)
SELECT * FROM r WHERE len(reasons) > 0
