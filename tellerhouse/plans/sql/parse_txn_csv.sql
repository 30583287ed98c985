-- Transactions split out of raw CSV lines by position.
WITH split AS (
    SELECT file_name,
           [
               nullif(CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '\"', '"') ELSE field END, '')
               FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"\\]|\\.)*"|[^,]*),', 1)
           ] AS f
    FROM txn_csv_lines
    WHERE line_no <> 1 AND trim(line_text, ' ') <> ''
)
SELECT f[1] AS txn_id, f[2] AS account_id, f[3] AS txn_ts, TRY_CAST(replace(f[4], ',', '') AS DECIMAL(18, 2)) AS amount,
       f[5] AS currency, f[6] AS channel, f[7] AS merchant_category, f[8] AS txn_type, f[9] AS counterparty_account,
       f[10] AS status, f[11] AS device_id, f[12] AS city,
       TRY_CAST(regexp_extract(file_name, 'dt=(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS ingest_date
FROM split
