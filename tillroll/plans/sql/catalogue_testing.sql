-- New products with what catalogue ads cost and report, and what the shop sold.
-- uses: catalogue_sync, ad_products_ingest, variant_sales
WITH clock AS (SELECT CAST(max(created_at) AT TIME ZONE 'UTC' AS TIMESTAMP) AS as_of FROM shop_orders), c AS (
  SELECT brand_id, product_id, max(product_handle) AS product_handle, max(product_title) AS product_title, min(product_created_at) AS created, bool_or(active) AS active, any_value(as_of) AS as_of
  FROM catalogue_sync, clock WHERE product_created_at BETWEEN as_of - INTERVAL 45 DAY AND as_of GROUP BY ALL
), a AS (
  SELECT brand_id, shopify_product_id AS product_id, sum(spend_gbp) AS spend, sum(impressions) AS i, sum(clicks) AS k, sum(meta_reported_purchases) AS p, sum(meta_reported_revenue) AS r
  FROM ad_products_ingest WHERE resolution = 'meta_catalog' GROUP BY ALL
), s AS (
  SELECT brand_id, product_id, sum(quantity) AS units, sum(line_total_gbp) AS revenue, coalesce(sum(line_cogs_gbp), 0) AS cogs FROM variant_sales GROUP BY ALL
)
SELECT brand_id, product_id, product_handle, product_title, CAST(created AS DATE) AS created_date, CAST(floor(epoch(as_of - created) / 86400) AS INTEGER) AS days_since_created, active,
  round(coalesce(spend, 0), 2) AS catalogue_spend, coalesce(i, 0) AS catalogue_impressions, coalesce(k, 0) AS catalogue_clicks, round(spend::DOUBLE / nullif(k, 0), 3) AS catalogue_cpc,
  round(spend::DOUBLE * 1000 / nullif(i, 0), 3) AS catalogue_cpm, coalesce(p, 0) AS meta_reported_purchases, round(coalesce(r, 0), 2) AS meta_reported_revenue, coalesce(units, 0) AS shopify_units,
  round(coalesce(revenue, 0), 2) AS shopify_revenue, round(coalesce(cogs, 0), 2) AS shopify_cogs, round(coalesce(revenue, 0)::DOUBLE / nullif(spend, 0)::DOUBLE, 2) AS shopify_roas_vs_catalogue,
  round(coalesce(revenue, 0) - coalesce(cogs, 0) - coalesce(spend, 0), 2) AS gross_contribution
FROM c LEFT JOIN a USING (brand_id, product_id) LEFT JOIN s USING (brand_id, product_id)
