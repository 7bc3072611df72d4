-- Customers from order records: last non-NULL contact and consent values, last counters.
WITH d AS (
  SELECT * FROM shop_orders WHERE customer IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id, updated_at ORDER BY id) = 1
), r AS (
  SELECT CAST(customer.id AS VARCHAR) AS customer_id, brand_id, created_at, {'u': updated_at, 'i': id} AS o,
    nullif(lower(trim(customer.email)), '') AS email, customer.first_name AS fn, customer.last_name AS ln,
    customer.accepts_marketing AS am, customer.sms_consent AS sc, customer.orders_count AS oc,
    TRY_CAST(customer.total_spent AS DECIMAL(18,4)) AS ts
  FROM d
)
SELECT customer_id, brand_id, arg_max(email, o) AS customer_email, arg_max(fn, o) AS first_name,
  arg_max(ln, o) AS last_name, arg_max(am, o) AS accepts_marketing, arg_max(sc, o) AS sms_consent,
  arg_max_null(oc, o) AS total_orders, arg_max_null(ts, o) AS revenue_ltv,
  CAST(min(created_at) AT TIME ZONE 'UTC' AS TIMESTAMP) AS first_seen_at,
  CAST(max(created_at) AT TIME ZONE 'UTC' AS TIMESTAMP) AS last_seen_at
FROM r GROUP BY customer_id, brand_id
