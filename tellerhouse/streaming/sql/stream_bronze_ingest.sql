-- The rows, ids and amount of each delivered file.
-- uses: dated_raw_txns
SELECT file_name, ingest_date, count(*) AS row_count, count(DISTINCT txn_id) AS txn_ids,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(28, 2)) AS amount
FROM dated_raw_txns
GROUP BY ALL
