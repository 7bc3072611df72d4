-- The 20 most frequent texts (merchant, else counterparty, else description; trimmed, upper case)
-- among uncategorised rows of the 90 days before the data's clock, per ledger and card.
-- uses: bank_ingest, card_statement_ingest
WITH clock AS (
  SELECT CAST(max(created_at) AT TIME ZONE 'UTC' AS TIMESTAMP) AS as_of FROM shop_orders
), rows AS (
  SELECT 'bank' AS ledger, CAST(NULL AS VARCHAR) AS card,
    upper(trim(coalesce(merchant_name, counterparty_name, description))) AS text, amount_gbp
  FROM bank_ingest, clock
  WHERE our_category IS NULL AND created_at >= as_of - INTERVAL 90 DAY AND created_at < as_of
  UNION ALL
  SELECT 'card', card, upper(trim(coalesce(merchant_name, description))), amount_gbp
  FROM card_statement_ingest, clock
  WHERE our_category IS NULL AND transaction_date >= CAST(as_of - INTERVAL 90 DAY AS DATE)
    AND transaction_date < CAST(as_of AS DATE)
), agg AS (
  SELECT ledger, card, text, count(*) AS n_rows, CAST(sum(amount_gbp) AS DECIMAL(18,4)) AS total_gbp
  FROM rows GROUP BY ALL
)
SELECT *, CAST(row_number() OVER (PARTITION BY ledger, card ORDER BY n_rows DESC, abs(total_gbp) DESC, text) AS INTEGER) AS rank
FROM agg
QUALIFY rank <= 20
