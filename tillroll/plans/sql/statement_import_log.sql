-- Each load of a statement file for a card: loaded the first time, skipped later.  A line of a loaded file is new if its
-- fingerprint is in no earlier load (by time, file, card), incomplete without a readable date and amount, else repeated.
-- uses: statement_line_fingerprint
WITH loads AS (
  SELECT file_name, card, CAST(loaded_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS loaded_at, count(*) AS total_lines FROM card_statement_lines GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY file_name, card ORDER BY loaded_at) = 1 AS loaded FROM loads
), complete AS (
  SELECT f.file_name, f.card, f.loaded_at,
    row_number() OVER (PARTITION BY f.transaction_hash ORDER BY f.loaded_at, f.file_name, f.card) = 1 AS fresh
  FROM statement_line_fingerprint f
  JOIN ranked r ON r.loaded AND r.file_name = f.file_name AND r.card = f.card AND r.loaded_at = f.loaded_at
  JOIN card_statement_lines l ON l.file_name = f.file_name AND l.card = f.card AND l.line_no = f.line_no
    AND CAST(l.loaded_at AT TIME ZONE 'UTC' AS TIMESTAMP) = f.loaded_at
  WHERE TRY_STRPTIME(trim(l.date), '%d/%m/%Y') IS NOT NULL AND TRY_CAST(replace(trim(l.amount), ',', '') AS DECIMAL(18,4)) IS NOT NULL
), n AS (
  SELECT file_name, card, loaded_at, count(*) AS whole, count(*) FILTER (WHERE fresh) AS fresh FROM complete GROUP BY ALL
)
SELECT file_name, card, loaded_at, CASE WHEN loaded THEN 'loaded' ELSE 'skipped' END AS status, total_lines,
  CASE WHEN loaded THEN total_lines - coalesce(whole, 0) END AS incomplete, CASE WHEN loaded THEN coalesce(fresh, 0) END AS inserted,
  CASE WHEN loaded THEN coalesce(whole, 0) - coalesce(fresh, 0) END AS repeated
FROM ranked LEFT JOIN n USING (file_name, card, loaded_at)
