-- Units in the 7 and 30 days up to the data's clock (creation time of the newest landed order) and lifetime
-- for handles tagged best_seller ('_' any one character, case ignored), the 30-day country mix rounded half
-- up once to 1 place, and the trend of the 7-day rate against 1.2 and 0.8 times the 30-day rate.
-- uses: variant_sales, catalogue_sync
WITH clock AS (
  SELECT CAST(max(created_at) AT TIME ZONE 'UTC' AS TIMESTAMP) AS as_of FROM shop_orders
), tagged AS (
  SELECT product_handle, product_title FROM catalogue_sync
  WHERE product_tags ILIKE '%best_seller%'
  QUALIFY row_number() OVER (PARTITION BY product_handle ORDER BY product_created_at ASC NULLS FIRST,
                                  product_id ASC NULLS FIRST, variant_id ASC NULLS FIRST) = 1
), s AS (
  SELECT v.product_handle, v.quantity, upper(v.shipping_country_code) AS c,
    v.order_created_at >= as_of - INTERVAL 7 DAY AND v.order_created_at <= as_of AS in7,
    v.order_created_at >= as_of - INTERVAL 30 DAY AND v.order_created_at <= as_of AS in30
  FROM variant_sales v, clock
  WHERE v.product_handle IN (SELECT product_handle FROM tagged)
), a AS (
  SELECT product_handle,
    coalesce(sum(quantity) FILTER (WHERE in7), 0) AS u7, coalesce(sum(quantity) FILTER (WHERE in30), 0) AS u30,
    coalesce(sum(quantity), 0) AS u_life,
    coalesce(sum(quantity) FILTER (WHERE in30 AND c = 'GB'), 0) AS gb,
    coalesce(sum(quantity) FILTER (WHERE in30 AND c = 'US'), 0) AS us,
    -- the 27 EU member states
    coalesce(sum(quantity) FILTER (WHERE in30 AND c IN ('AT', 'BE', 'BG', 'HR', 'CY', 'CZ', 'DK', 'EE', 'FI', 'FR',
      'DE', 'GR', 'HU', 'IE', 'IT', 'LV', 'LT', 'LU', 'MT', 'NL', 'PL', 'PT', 'RO', 'SK', 'SI', 'ES', 'SE')), 0) AS eu
  FROM s GROUP BY product_handle
), j AS (
  SELECT t.product_handle, t.product_title, CAST(coalesce(u7, 0) AS HUGEINT) AS u7,
    CAST(coalesce(u30, 0) AS HUGEINT) AS u30, CAST(coalesce(u_life, 0) AS HUGEINT) AS u_life,
    CAST(coalesce(gb, 0) AS HUGEINT) AS gb, CAST(coalesce(us, 0) AS HUGEINT) AS us, CAST(coalesce(eu, 0) AS HUGEINT) AS eu,
    CAST(coalesce((SELECT sum(quantity) FROM s WHERE s.product_handle = t.product_handle AND in30
                     AND c IS NOT NULL AND c NOT IN ('GB', 'US', 'AT', 'BE', 'BG', 'HR', 'CY', 'CZ', 'DK', 'EE', 'FI',
                       'FR', 'DE', 'GR', 'HU', 'IE', 'IT', 'LV', 'LT', 'LU', 'MT', 'NL', 'PL', 'PT', 'RO', 'SK', 'SI',
                       'ES', 'SE')), 0) AS HUGEINT) AS rw
  FROM tagged t LEFT JOIN a USING (product_handle)
)
SELECT product_handle, product_title, CAST(u7 AS BIGINT) AS u7, CAST(u30 AS BIGINT) AS u30,
  CAST(u_life AS BIGINT) AS u_life,
  CASE WHEN u30 <> 0 THEN CAST(((gb * 2000 + u30) // (2 * u30)) * 0.1 AS DECIMAL(18,4)) END AS uk_pct,
  CASE WHEN u30 <> 0 THEN CAST(((us * 2000 + u30) // (2 * u30)) * 0.1 AS DECIMAL(18,4)) END AS us_pct,
  CASE WHEN u30 <> 0 THEN CAST(((eu * 2000 + u30) // (2 * u30)) * 0.1 AS DECIMAL(18,4)) END AS eu_pct,
  CASE WHEN u30 <> 0 THEN CAST(((rw * 2000 + u30) // (2 * u30)) * 0.1 AS DECIMAL(18,4)) END AS row_pct,
  CASE WHEN u7 * 300 > u30 * 84 THEN 'rising' WHEN u7 * 300 < u30 * 56 THEN 'falling' ELSE 'steady' END AS trend
FROM j
