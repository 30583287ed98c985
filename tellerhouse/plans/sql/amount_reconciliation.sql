-- Rows and money at each stage of the silver load.
-- uses: silver_transactions, quarantine_transactions
WITH entries (stage, weight, amount) AS (
    SELECT unnest(['RAW', 'DUPLICATE', 'SUPERSEDED', 'CORRECTION', 'MULTIPLIED', 'QUARANTINED', 'SILVER']), 0, 0
    UNION ALL SELECT unnest(['RAW', 'DUPLICATE']), 1, amount FROM raw_txns
    UNION ALL SELECT 'DUPLICATE', -1, amount FROM dedup_transactions
    UNION ALL SELECT 'SUPERSEDED', 1, amount FROM dedup_transactions WHERE txn_id IN (SELECT txn_id FROM txn_updates)
    UNION ALL SELECT 'CORRECTION', 1, amount FROM txn_updates
    UNION ALL SELECT unnest(['QUARANTINED', 'MULTIPLIED']), 1, amount FROM quarantine_transactions
    UNION ALL SELECT unnest(['SILVER', 'MULTIPLIED']), 1, amount FROM silver_transactions
    UNION ALL SELECT 'MULTIPLIED', -1, amount FROM upsert_corrections
)
SELECT stage, CAST(sum(weight) AS BIGINT) AS row_count,
       CAST(sum(weight * CAST(amount AS DECIMAL(28, 2))) AS DECIMAL(28, 2)) AS amount
FROM entries
GROUP BY stage
