-- The control figures of the silver load.
-- uses: silver_transactions, quarantine_transactions
SELECT 'status' AS metric, status AS label, count(*) AS figure FROM silver_transactions GROUP BY status
UNION ALL SELECT 'raw_rows', NULL, count(*) FROM raw_txns
UNION ALL SELECT 'duplicates_removed', NULL, (SELECT count(*) FROM raw_txns) - count(*) FROM dedup_transactions
UNION ALL SELECT 'rows_after_corrections', NULL, count(*) FROM upsert_corrections
UNION ALL SELECT 'negative_amount', NULL, count(*) FROM quarantine_transactions WHERE bad_reason = 'NEGATIVE_AMOUNT'
UNION ALL SELECT 'orphan_account', NULL, count(*) FROM quarantine_transactions WHERE bad_reason = 'ORPHAN_ACCOUNT'
UNION ALL SELECT 'silver_rows', NULL, count(*) FROM silver_transactions
UNION ALL SELECT 'fraud_rows', NULL, count(*) FROM silver_transactions WHERE is_fraud
UNION ALL SELECT 'txn_id_unique', NULL, CAST(count(*) = 0 AS BIGINT)
          FROM (SELECT 1 FROM silver_transactions GROUP BY txn_id HAVING count(*) > 1)
