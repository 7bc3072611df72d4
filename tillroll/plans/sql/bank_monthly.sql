-- Monthly bank totals by rule category; the ledger rows as the bank ingest builds them.
WITH b AS (
  SELECT * FROM bank_transactions
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY settled IS NOT NULL DESC, created DESC, settled DESC) = 1
), t AS (
  SELECT id, created, CAST(CAST(amount AS DECIMAL(20,0)) / 100 AS DECIMAL(18,4)) AS amt,
    description, merchant.name AS merchant_name, counterparty.name AS counterparty_name
  FROM b
), r AS (
  SELECT * FROM category_rules WHERE ledger = 'bank'
), hits AS (
  SELECT t.id, r.id AS rule_id, r.our_category
  FROM t JOIN r ON (
    CASE r.match_field WHEN 'description' THEN trim(t.description) WHEN 'merchant_name' THEN trim(t.merchant_name)
      WHEN 'counterparty_name' THEN trim(t.counterparty_name) END) IS NOT NULL
   AND (CASE r.match_field WHEN 'description' THEN trim(t.description) WHEN 'merchant_name' THEN trim(t.merchant_name)
      WHEN 'counterparty_name' THEN trim(t.counterparty_name) END) <> ''
   AND CASE r.match_type
     WHEN 'exact' THEN (CASE r.match_field WHEN 'description' THEN trim(t.description) WHEN 'merchant_name' THEN trim(t.merchant_name)
       WHEN 'counterparty_name' THEN trim(t.counterparty_name) END) = r.pattern
     WHEN 'contains' THEN strpos(lower(CASE r.match_field WHEN 'description' THEN trim(t.description) WHEN 'merchant_name' THEN trim(t.merchant_name)
       WHEN 'counterparty_name' THEN trim(t.counterparty_name) END), lower(r.pattern)) > 0
     WHEN 'prefix' THEN starts_with(lower(CASE r.match_field WHEN 'description' THEN trim(t.description) WHEN 'merchant_name' THEN trim(t.merchant_name)
       WHEN 'counterparty_name' THEN trim(t.counterparty_name) END), lower(r.pattern))
     ELSE false END
), win AS (
  SELECT id, arg_min(our_category, rule_id) AS cat FROM hits GROUP BY id
)
SELECT CAST(date_trunc('month', t.created AT TIME ZONE 'UTC') AS DATE) AS month, coalesce(win.cat, 'uncategorised') AS category,
  count(*) AS n_transactions, CAST(sum(amt) AS DECIMAL(18,4)) AS net_gbp,
  CAST(coalesce(sum(amt) FILTER (WHERE amt > 0), 0) AS DECIMAL(18,4)) AS money_in_gbp,
  CAST(coalesce(sum(-amt) FILTER (WHERE amt < 0), 0) AS DECIMAL(18,4)) AS money_out_gbp
FROM t LEFT JOIN win USING (id)
GROUP BY ALL
