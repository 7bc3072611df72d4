-- Headline cards from each brand's newest snapshot row: AOV and MER rounded half up to 2 places
-- (NULL on a zero divisor, exact integer arithmetic on the scaled amounts) and revenue x 0.579 - spend.
-- uses: live_sales_snapshot
WITH l AS (
  SELECT * FROM live_sales_snapshot
  QUALIFY row_number() OVER (PARTITION BY brand_id ORDER BY snapshot_date DESC, snapshot_hour DESC) = 1
), z AS (
  SELECT *, CAST(revenue * 10000 AS HUGEINT) AS r, CAST(spend * 10000 AS HUGEINT) AS sp FROM l
)
SELECT brand_id, snapshot_date, snapshot_hour, orders, items, revenue,
  CASE WHEN orders <> 0 THEN CAST(sign(r) * sign(orders) * ((2 * abs(r) + 100 * abs(orders)) // (200 * abs(orders)))
                                  * 0.01 AS DECIMAL(18,4)) END AS aov,
  spend,
  CASE WHEN sp <> 0 THEN CAST(sign(r) * sign(sp) * ((200 * abs(r) + abs(sp)) // (2 * abs(sp))) * 0.01 AS DECIMAL(18,4))
  END AS mer,
  CAST(round(revenue * 0.579 - spend, 2) AS DECIMAL(18,4)) AS est_net_profit
FROM z
