-- Each customer's earliest order per brand (created_at, then order_id, ascending) is new and the rest
-- returning; guest orders keep the stored flag, which the first load leaves NULL.
-- uses: orders_ingest
SELECT order_id, customer_id, brand_id,
  CASE WHEN customer_id IS NULL OR override_flag THEN NULL
       ELSE row_number() OVER (PARTITION BY customer_id, brand_id
                               ORDER BY created_at ASC NULLS FIRST, order_id ASC NULLS FIRST) = 1
  END AS is_new_customer
FROM orders_ingest
