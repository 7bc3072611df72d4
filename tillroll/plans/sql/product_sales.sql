-- Lifetime sales per (brand, product) over sold lines: greatest catalogue attributes, distinct orders and
-- variants, units, money sums at 4 places (lines without COGS count 0), first and last sale.
-- uses: variant_sales
SELECT brand_id, product_id, max(product_handle) AS product_handle, max(product_title) AS product_title,
  max(product_type) AS product_type, max(product_created_at) AS product_created_at,
  bool_or(variant_active) AS any_variant_active,
  count(DISTINCT order_id) AS orders, count(DISTINCT variant_id) AS variants_sold,
  CAST(sum(quantity) AS BIGINT) AS units_sold,
  CAST(round(sum(line_total_gbp), 4) AS DECIMAL(18,4)) AS revenue_gbp,
  CAST(round(coalesce(sum(line_cogs_gbp), 0), 4) AS DECIMAL(18,4)) AS cogs_gbp,
  CAST(round(sum(line_gross_profit_gbp), 4) AS DECIMAL(18,4)) AS gross_profit_gbp,
  min(order_created_at) AS first_sold_at, max(order_created_at) AS last_sold_at
FROM variant_sales
GROUP BY brand_id, product_id
