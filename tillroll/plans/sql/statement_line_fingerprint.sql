-- Stable hash per statement line over raw date|description|amount|repeat index|card.
WITH r AS (
  SELECT file_name, card, loaded_at, line_no, date, description, amount,
    CAST(row_number() OVER (PARTITION BY file_name, card, loaded_at, date, description, amount ORDER BY line_no) - 1
         AS INTEGER) AS repeat_index
  FROM card_statement_lines
)
SELECT file_name, card, CAST(loaded_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS loaded_at, line_no, repeat_index,
  substr(sha256(concat_ws('|', coalesce(date, ''), coalesce(description, ''), coalesce(amount, ''),
                          CAST(repeat_index AS VARCHAR), coalesce(card, ''))), 1, 32) AS transaction_hash
FROM r
