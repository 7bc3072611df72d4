-- Uncategorised card rows, newest first.
-- uses: card_statement_ingest
SELECT transaction_hash, card, transaction_date, amount_gbp, description, merchant_name
FROM card_statement_ingest
WHERE our_category IS NULL
ORDER BY transaction_date DESC, transaction_hash
