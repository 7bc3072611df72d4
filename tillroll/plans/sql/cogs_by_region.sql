-- Monthly (Europe/London) cost of goods against revenue for valid orders with final COGS, by UK, USA, EU27
-- and rest of world; percentages rounded half up once to 1 place, NULL on a zero divisor.
-- uses: orders_ingest, cogs_reconciliation
WITH o AS (
  SELECT CAST(date_trunc('month', CAST((o.created_at AT TIME ZONE 'UTC') AT TIME ZONE 'Europe/London' AS DATE))
              AS DATE) AS month,
    CASE WHEN upper(o.shipping_country_code) = 'GB' THEN 'UK' WHEN upper(o.shipping_country_code) = 'US' THEN 'USA'
      -- the 27 EU member states
      WHEN upper(o.shipping_country_code) IN ('AT', 'BE', 'BG', 'HR', 'CY', 'CZ', 'DK', 'EE', 'FI', 'FR', 'DE', 'GR',
        'HU', 'IE', 'IT', 'LV', 'LT', 'LU', 'MT', 'NL', 'PL', 'PT', 'RO', 'SK', 'SI', 'ES', 'SE') THEN 'EU27'
      ELSE 'ROW' END AS region,
    o.revenue_gbp, c.cogs_gbp
  FROM orders_ingest o JOIN cogs_reconciliation c USING (order_id)
  WHERE o.financial_status NOT IN ('voided', 'refunded') AND c.cogs_status = 'final'
), a AS (
  SELECT month, region, count(*) AS orders, sum(revenue_gbp) AS rev, sum(cogs_gbp) AS cogs FROM o
  GROUP BY month, region
), s AS (
  SELECT *, CAST(rev * 10000 AS HUGEINT) AS r, CAST(cogs * 10000 AS HUGEINT) AS c, CAST(orders AS HUGEINT) AS n,
    CAST(sum(rev) OVER (PARTITION BY month) * 10000 AS HUGEINT) AS mr,
    CAST(sum(cogs) OVER (PARTITION BY month) * 10000 AS HUGEINT) AS mc,
    CAST(sum(orders) OVER (PARTITION BY month) AS HUGEINT) AS mn
  FROM a
)
SELECT month, region, CAST(orders AS BIGINT) AS orders,
  CAST(round(rev, 2) AS DECIMAL(18,4)) AS revenue, CAST(round(cogs, 2) AS DECIMAL(18,4)) AS cogs,
  CASE WHEN r <> 0 THEN CAST(sign(c) * sign(r) * ((abs(c) * 2000 + abs(r)) // (2 * abs(r))) * 0.1 AS DECIMAL(18,4)) END
    AS cogs_pct,
  CASE WHEN mn <> 0 THEN CAST(sign(n) * sign(mn) * ((abs(n) * 2000 + abs(mn)) // (2 * abs(mn))) * 0.1 AS DECIMAL(18,4)) END
    AS order_share_pct,
  CASE WHEN mr <> 0 THEN CAST(sign(mc) * sign(mr) * ((abs(mc) * 2000 + abs(mr)) // (2 * abs(mr))) * 0.1 AS DECIMAL(18,4)) END
    AS blended_cogs_pct
FROM s
