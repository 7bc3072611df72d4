-- Providers by destination and month; percentiles are values that occur.
-- uses: fulfilment_ingest, fulfilment_timings
WITH f AS (
  SELECT f.*, date_trunc('month', order_placed_at)::DATE AS month, hours_to_dispatch AS hd, hours_to_delivery AS hl,
    dispatched_at IS NOT NULL AND delivered_at IS NOT NULL AS both_known, delivered_at > dispatched_at + INTERVAL 7 DAY AS slow
  FROM fulfilment_ingest f JOIN fulfilment_timings USING (provider, provider_order_id)
)
SELECT provider, country_code, month, count(*) AS sub_orders, round(100.0::DOUBLE * count(*) FILTER (WHERE is_cancelled) / count(*), 1) AS cancelled_pct,
  count(dispatched_at) FILTER (WHERE NOT is_cancelled) AS dispatched, count(delivered_at) FILTER (WHERE NOT is_cancelled) AS delivered,
  quantile_disc(hd, 0.5) FILTER (WHERE NOT is_cancelled) AS dispatch_hours_median, quantile_disc(hd, 0.9) FILTER (WHERE NOT is_cancelled) AS dispatch_hours_p90,
  quantile_disc(hl, 0.5) FILTER (WHERE NOT is_cancelled) AS delivery_hours_median, quantile_disc(hl, 0.9) FILTER (WHERE NOT is_cancelled) AS delivery_hours_p90,
  round(100.0::DOUBLE * count(*) FILTER (WHERE NOT is_cancelled AND both_known AND slow) / nullif(count(*) FILTER (WHERE NOT is_cancelled AND both_known), 0), 1) AS slow_pct,
  round(avg(cogs_gbp_incl_vat) FILTER (WHERE NOT is_cancelled) + 0.0000001, 2) AS mean_cost
FROM f GROUP BY ALL
