-- First load of the orders table over the whole landed history: the newest version of each order
-- (copies once) unless that version breaks a validation rule, typed, with the defaults of inserted rows.
-- uses: landed_orders_validation
WITH n AS (
  SELECT * FROM shop_orders
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1
), ok AS (
  SELECT n.* FROM n
  WHERE NOT EXISTS (SELECT 1 FROM landed_orders_validation q
                    WHERE q.order_id = CAST(n.id AS VARCHAR)
                      AND q.updated_at = CAST(n.updated_at AT TIME ZONE 'UTC' AS TIMESTAMP))
)
SELECT CAST(id AS VARCHAR) AS order_id, brand_id, name AS order_name,
  CAST(created_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS created_at,
  CAST(updated_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS updated_at, financial_status,
  TRY_CAST(total_price AS DECIMAL(18,4)) AS revenue_gbp, TRY_CAST(subtotal_price AS DECIMAL(18,4)) AS subtotal_gbp,
  TRY_CAST(total_tax AS DECIMAL(18,4)) AS total_tax_gbp, TRY_CAST(total_discounts AS DECIMAL(18,4)) AS discount_amount_gbp,
  CAST(coalesce(list_sum(list_transform(coalesce(shipping_lines, []),
                                        lambda s: coalesce(TRY_CAST(s.price AS DECIMAL(18,4)), 0))), 0) AS DECIMAL(18,4))
    AS shipping_charged_gbp,
  CAST(customer.id AS VARCHAR) AS customer_id, nullif(lower(trim(customer.email)), '') AS customer_email,
  discount_codes[1].code AS discount_code, shipping_address.country_code AS shipping_country_code,
  CAST(coalesce(len(line_items), 0) AS INTEGER) AS line_items_count,
  CAST(NULL AS DECIMAL(18,4)) AS cogs_gbp, 'pending' AS cogs_status, 'unmatched' AS fulfillment_match_status,
  false AS override_flag
FROM ok
