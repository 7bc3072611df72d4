-- Charge-card ledger: each (file, card) at its first load, complete lines only, first write per
-- fingerprint, then the first matching card rule by id, else the payment-received fallback.
WITH first_load AS (
  SELECT file_name, card, min(loaded_at) AS loaded_at FROM card_statement_lines GROUP BY ALL
), l AS (
  SELECT s.*,
    CAST(row_number() OVER (PARTITION BY s.file_name, s.card, s.loaded_at, s.date, s.description, s.amount
                            ORDER BY s.line_no) - 1 AS INTEGER) AS repeat_index
  FROM card_statement_lines s JOIN first_load USING (file_name, card, loaded_at)
), parsed AS (
  SELECT substr(sha256(concat_ws('|', coalesce(date, ''), coalesce(description, ''), coalesce(amount, ''),
                                 CAST(repeat_index AS VARCHAR), coalesce(card, ''))), 1, 32) AS transaction_hash,
    card, TRY_STRPTIME(trim(date), '%d/%m/%Y')::DATE AS transaction_date,
    trim(regexp_replace(description, '\s+', ' ', 'g')) AS description,
    nullif(trim(regexp_split_to_array(description, ' {3,}')[1]), '') AS merchant_name,
    TRY_CAST(replace(trim(amount), ',', '') AS DECIMAL(18,4)) AS amount_gbp,
    file_name AS source_file, loaded_at, line_no
  FROM l
  WHERE trim(coalesce(date, '')) <> '' AND trim(coalesce(amount, '')) <> ''
), complete AS (
  SELECT * FROM parsed WHERE transaction_date IS NOT NULL AND amount_gbp IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY transaction_hash ORDER BY loaded_at, source_file, line_no) = 1
), rules AS (
  SELECT * FROM category_rules WHERE ledger = 'card'
), hits AS (
  SELECT c.transaction_hash, r.id AS rule_id, r.our_category
  FROM complete c JOIN rules r ON (r.card IS NULL OR r.card = c.card)
  WHERE CASE r.match_field WHEN 'description' THEN trim(c.description) WHEN 'merchant_name' THEN trim(c.merchant_name) END <> ''
    AND CASE r.match_type
      WHEN 'exact' THEN lower(CASE r.match_field WHEN 'description' THEN trim(c.description)
                                                 WHEN 'merchant_name' THEN trim(c.merchant_name) END) = lower(r.pattern)
      WHEN 'contains' THEN strpos(lower(CASE r.match_field WHEN 'description' THEN trim(c.description)
                                                           WHEN 'merchant_name' THEN trim(c.merchant_name) END), lower(r.pattern)) > 0
      WHEN 'prefix' THEN starts_with(lower(CASE r.match_field WHEN 'description' THEN trim(c.description)
                                                              WHEN 'merchant_name' THEN trim(c.merchant_name) END), lower(r.pattern))
      ELSE false END
), win AS (
  SELECT transaction_hash, arg_min(our_category, rule_id) AS rule_category FROM hits GROUP BY ALL
), cat AS (
  SELECT c.*, coalesce(win.rule_category,
    CASE WHEN strpos(upper(c.description), 'PAYMENT RECEIVED') > 0 THEN 'AMEX_PAYMENT_RECEIVED' END) AS our_category
  FROM complete c LEFT JOIN win USING (transaction_hash)
)
SELECT transaction_hash, card, transaction_date, description, merchant_name, amount_gbp,
  CASE WHEN amount_gbp < 0 THEN 'payment'
       WHEN strpos(upper(description), 'REFUND') > 0 OR strpos(upper(description), 'CREDIT') > 0 THEN 'credit'
       ELSE 'charge' END AS transaction_type,
  our_category, our_category IS NULL AS needs_review, source_file
FROM cat
