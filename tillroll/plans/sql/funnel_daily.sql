-- Daily funnel per channel group: sums, step rates as ratios of sums (percent, 2 places,
-- half up, exact integer arithmetic) and average order value (4 places).
-- uses: traffic_channels_ingest
WITH s AS (
  SELECT date, property_id, channel_group,
    CAST(sum(sessions) AS BIGINT) AS sessions, CAST(sum(engaged_sessions) AS BIGINT) AS engaged_sessions,
    CAST(sum(add_to_carts) AS BIGINT) AS add_to_carts, CAST(sum(checkouts) AS BIGINT) AS checkouts,
    CAST(sum(ecommerce_purchases) AS BIGINT) AS ecommerce_purchases,
    CAST(sum(total_revenue) AS DECIMAL(18,4)) AS total_revenue
  FROM traffic_channels_ingest GROUP BY ALL
)
SELECT *,
  CASE WHEN sessions <> 0 THEN CAST(sign(engaged_sessions) * ((abs(engaged_sessions) * 20000 + abs(sessions)) // (2 * abs(sessions))) * sign(sessions) * 0.01 AS DECIMAL(18,4)) END AS engagement_rate_pct,
  CASE WHEN sessions <> 0 THEN CAST(sign(add_to_carts) * ((abs(add_to_carts) * 20000 + abs(sessions)) // (2 * abs(sessions))) * sign(sessions) * 0.01 AS DECIMAL(18,4)) END AS atc_rate_pct,
  CASE WHEN add_to_carts <> 0 THEN CAST(sign(checkouts) * ((abs(checkouts) * 20000 + abs(add_to_carts)) // (2 * abs(add_to_carts))) * sign(add_to_carts) * 0.01 AS DECIMAL(18,4)) END AS atc_to_checkout_rate_pct,
  CASE WHEN checkouts <> 0 THEN CAST(sign(ecommerce_purchases) * ((abs(ecommerce_purchases) * 20000 + abs(checkouts)) // (2 * abs(checkouts))) * sign(checkouts) * 0.01 AS DECIMAL(18,4)) END AS checkout_to_purchase_rate_pct,
  CASE WHEN sessions <> 0 THEN CAST(sign(ecommerce_purchases) * ((abs(ecommerce_purchases) * 20000 + abs(sessions)) // (2 * abs(sessions))) * sign(sessions) * 0.01 AS DECIMAL(18,4)) END AS overall_conv_rate_pct,
  CASE WHEN ecommerce_purchases <> 0 THEN CAST(sign(total_revenue) * ((CAST(abs(total_revenue) * 10000 AS HUGEINT) * 2 + abs(ecommerce_purchases)) // (2 * abs(ecommerce_purchases))) * sign(ecommerce_purchases) * 0.0001 AS DECIMAL(18,4)) END AS aov_gbp
FROM s
