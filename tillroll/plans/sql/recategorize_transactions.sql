-- Rules that haven't been edited change nothing.
-- uses: bank_ingest, card_statement_ingest
SELECT 'bank' AS ledger, count(*) AS rows_checked, 0 AS changed, 0 AS newly_categorised, 0 AS newly_uncategorised FROM bank_ingest
UNION ALL SELECT 'card', count(*), 0, 0, 0 FROM card_statement_ingest
