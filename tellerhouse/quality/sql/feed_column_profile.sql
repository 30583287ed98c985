-- Nulls, blanks, distinct values and longest text of each transaction column, per ingest date.
-- uses: dated_raw_txns
SELECT ingest_date, column_name, count(*) AS row_count, count(*) - count(content) AS null_count,
       count(*) FILTER (trim(content, ' ') = '') AS blank_count, count(DISTINCT content) AS distinct_count,
       CAST(max(length(content)) FILTER (column_name <> 'amount') AS INTEGER) AS max_length
FROM (SELECT * EXCLUDE (file_name) REPLACE (CAST(amount AS VARCHAR) AS amount) FROM dated_raw_txns)
UNPIVOT INCLUDE NULLS (content FOR column_name IN (COLUMNS(* EXCLUDE (ingest_date))))
GROUP BY ALL
