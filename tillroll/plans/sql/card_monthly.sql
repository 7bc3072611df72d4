-- Monthly card charges and credits by card and category, without card repayments.
-- uses: card_statement_ingest
SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month, card,
  coalesce(our_category, 'uncategorised') AS category,
  count(*) FILTER (WHERE transaction_type = 'charge') AS n_charges,
  CAST(coalesce(sum(amount_gbp) FILTER (WHERE transaction_type = 'charge'), 0) AS DECIMAL(18,4)) AS charges_gbp,
  count(*) FILTER (WHERE transaction_type = 'credit') AS n_credits,
  CAST(coalesce(sum(abs(amount_gbp)) FILTER (WHERE transaction_type = 'credit'), 0) AS DECIMAL(18,4)) AS credits_gbp,
  CAST(coalesce(sum(amount_gbp) FILTER (WHERE transaction_type = 'charge'), 0)
       - coalesce(sum(abs(amount_gbp)) FILTER (WHERE transaction_type = 'credit'), 0) AS DECIMAL(18,4)) AS net_gbp
FROM card_statement_ingest
WHERE transaction_type <> 'payment'
GROUP BY ALL
