-- Bank ledger: one row per id (settled landing first, then the latest), pence to pounds, and the
-- first matching bank rule by id (exact is case-sensitive; contains and prefix ignore case).
WITH b AS (
  SELECT * FROM bank_transactions
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY settled IS NOT NULL DESC, created DESC, settled DESC) = 1
), t AS (
  SELECT id AS transaction_id, CAST(created AT TIME ZONE 'UTC' AS TIMESTAMP) AS created_at,
    CAST(settled AT TIME ZONE 'UTC' AS TIMESTAMP) AS settled_at,
    CAST(CAST(amount AS DECIMAL(20,0)) / 100 AS DECIMAL(18,4)) AS amount_gbp, currency, description,
    merchant.name AS merchant_name, counterparty.name AS counterparty_name
  FROM b
), v AS (
  SELECT t.transaction_id, r.id AS rule_id, r.our_category, r.match_type, r.pattern,
    trim(CASE r.match_field WHEN 'description' THEN t.description WHEN 'merchant_name' THEN t.merchant_name
                            WHEN 'counterparty_name' THEN t.counterparty_name END) AS value
  FROM t CROSS JOIN (SELECT * FROM category_rules WHERE ledger = 'bank') r
), win AS (
  SELECT transaction_id, arg_min(our_category, rule_id) AS rule_category
  FROM v
  WHERE value <> '' AND CASE match_type
    WHEN 'exact' THEN value = pattern
    WHEN 'contains' THEN strpos(lower(value), lower(pattern)) > 0
    WHEN 'prefix' THEN starts_with(lower(value), lower(pattern))
    ELSE false END
  GROUP BY ALL
)
SELECT t.*, win.rule_category AS our_category,
  CASE WHEN win.rule_category IS NOT NULL THEN 'rule' END AS our_category_source,
  win.rule_category IS NULL AS needs_review
FROM t LEFT JOIN win USING (transaction_id)
