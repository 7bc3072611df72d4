-- Uncategorised bank rows, newest first.
-- uses: bank_ingest
SELECT transaction_id, created_at, amount_gbp, description, merchant_name, counterparty_name
FROM bank_ingest
WHERE our_category IS NULL
ORDER BY created_at DESC, transaction_id
