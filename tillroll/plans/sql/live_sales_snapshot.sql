-- Running orders, units and gross revenue since local (Europe/London) midnight per brand, local date and
-- hour with orders, over the newest version of each order; the day's ad spend of the brand, 0 when none.
-- uses: ad_insights_ingest
WITH n AS (
  SELECT * FROM shop_orders
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1
), f AS (
  SELECT brand_id, CAST(created_at AT TIME ZONE 'Europe/London' AS DATE) AS snapshot_date,
    CAST(hour(created_at AT TIME ZONE 'Europe/London') AS INTEGER) AS snapshot_hour,
    coalesce(list_sum(list_transform(coalesce(line_items, []), lambda x: coalesce(CAST(x.quantity AS BIGINT), 0))), 0)
      AS units,
    coalesce(TRY_CAST(total_price AS DECIMAL(18,4)), 0) AS revenue
  FROM n
), h AS (
  SELECT brand_id, snapshot_date, snapshot_hour, count(*) AS h_orders, sum(units) AS h_items, sum(revenue) AS h_revenue
  FROM f GROUP BY brand_id, snapshot_date, snapshot_hour
), s AS (
  SELECT brand_id, date, sum(spend_gbp) AS spend FROM ad_insights_ingest GROUP BY brand_id, date
)
SELECT h.brand_id, h.snapshot_date, h.snapshot_hour,
  CAST(sum(h_orders) OVER w AS BIGINT) AS orders, CAST(sum(h_items) OVER w AS BIGINT) AS items,
  CAST(sum(h_revenue) OVER w AS DECIMAL(18,4)) AS revenue, CAST(coalesce(s.spend, 0) AS DECIMAL(18,4)) AS spend
FROM h LEFT JOIN s ON s.brand_id = h.brand_id AND s.date = h.snapshot_date
WINDOW w AS (PARTITION BY h.brand_id, h.snapshot_date ORDER BY h.snapshot_hour
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
