-- Monthly cost shares, the share of orders from returning customers, and what e-mail brought: flows plus half of campaigns.
-- uses: pl_monthly, orders_ingest, new_customer_flags, email_ingest
WITH r AS (
  SELECT CAST(date_trunc('month', o.created_at AT TIME ZONE 'UTC' AT TIME ZONE 'Europe/London') AS DATE) AS month, count(*) AS known, count(*) FILTER (WHERE NOT n.is_new_customer) AS back
  FROM orders_ingest o JOIN new_customer_flags n USING (order_id) WHERE financial_status NOT IN ('voided', 'refunded') AND o.customer_id IS NOT NULL GROUP BY ALL
), e AS (
  SELECT CAST(date_trunc('month', date) AS DATE) AS month, sum(CASE record_kind WHEN 'flow' THEN revenue_attributed WHEN 'campaign' THEN revenue_attributed * 0.5 ELSE 0 END) AS revenue FROM email_ingest GROUP BY ALL
), j AS (SELECT *, nullif(gross_revenue, 0)::DOUBLE AS g, coalesce(revenue, 0) AS email FROM pl_monthly LEFT JOIN r USING (month) LEFT JOIN e USING (month))
SELECT month, gross_revenue, round(cogs_orders * 100 / g, 2) AS cogs_pct, round(ad_spend * 100 / g, 2) AS ad_spend_pct, round(payment_fees * 100 / g, 2) AS fees_pct,
  round((card_overheads + bank_overheads) * 100 / g, 2) AS overheads_pct, operating_margin_pct, round(back * 100.0::DOUBLE / known, 2) AS returning_order_pct, round(email, 2) AS email_revenue,
  round(email * 100 / g, 2) AS email_revenue_pct FROM j
