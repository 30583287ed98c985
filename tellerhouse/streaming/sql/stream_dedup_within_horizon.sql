-- Each id's first copy, then the first that comes over two days of the stream's clock later, and so on.
-- uses: dated_raw_txns
WITH RECURSIVE clocked AS (
    SELECT * EXCLUDE (ingest_date),
           coalesce(max(ingest_date) OVER (ORDER BY file_name), DATE '1970-01-01') AS stream_date
    FROM dated_raw_txns
), emitted AS (
    SELECT txn_id, min(stream_date) AS stream_date FROM clocked GROUP BY txn_id
    UNION ALL
    SELECT c.txn_id, min(c.stream_date)
    FROM emitted e JOIN clocked c ON c.txn_id IS NOT DISTINCT FROM e.txn_id AND c.stream_date > e.stream_date + 2
    GROUP BY c.txn_id
)
SELECT c.*
FROM clocked c JOIN emitted e ON c.txn_id IS NOT DISTINCT FROM e.txn_id AND c.stream_date = e.stream_date
QUALIFY row_number() OVER (
    PARTITION BY c.txn_id, c.stream_date
    ORDER BY file_name, account_id NULLS FIRST, txn_ts NULLS FIRST, amount NULLS FIRST, currency NULLS FIRST,
             channel NULLS FIRST, merchant_category NULLS FIRST, txn_type NULLS FIRST,
             counterparty_account NULLS FIRST, status NULLS FIRST, device_id NULLS FIRST, city NULLS FIRST
) = 1
