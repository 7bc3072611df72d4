-- Newest sync row per variant; variants the brand's latest run (last hour) did not see are inactive.
WITH l AS (
  SELECT * FROM catalogue_variants
  QUALIFY row_number() OVER (PARTITION BY product_id, variant_id, brand_id ORDER BY synced_at DESC) = 1
), r AS (
  SELECT brand_id, max(synced_at) - INTERVAL 1 HOUR AS run_time FROM l GROUP BY brand_id
)
SELECT CAST(product_id AS VARCHAR) AS product_id, CAST(variant_id AS VARCHAR) AS variant_id, l.brand_id,
  handle AS product_handle, trim(title) AS product_title, product_type, variant_title,
  CASE WHEN trim(tags) = '' THEN NULL ELSE tags END AS product_tags,
  coalesce(status = 'active' AND synced_at >= run_time, false) AS active,
  CAST(created_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS product_created_at,
  CAST(synced_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS synced_at
FROM l JOIN r USING (brand_id)
