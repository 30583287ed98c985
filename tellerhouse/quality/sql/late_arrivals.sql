-- Transactions per posting date and days of delay, with the share that had arrived by then.
-- uses: dedup_transactions, readable_times, dated_raw_txns
WITH delays AS (
    SELECT CAST(r.instant AS DATE) AS posting_date,
           CAST(f.ingest_date - CAST(r.instant AS DATE) AS INTEGER) AS lag_days,
           count(*) AS txn_count, CAST(coalesce(sum(amount), 0) AS DECIMAL(28, 2)) AS amount
    FROM dedup_transactions t
    JOIN (SELECT DISTINCT file_name, ingest_date FROM dated_raw_txns) f USING (file_name)
    LEFT JOIN readable_times r ON r.written = t.txn_ts
    GROUP BY ALL
)
SELECT *,
       (SELECT sum(txn_count) FROM delays WHERE posting_date = d.posting_date AND lag_days <= d.lag_days)
           / (SELECT sum(txn_count) FROM delays WHERE posting_date = d.posting_date AND lag_days IS NOT NULL)
           AS arrived_share
FROM delays d
