-- The deduplicated transactions after their corrections.
-- uses: dedup_transactions
SELECT * EXCLUDE (file_name, copies), 'ORIGINAL' AS record_source
FROM dedup_transactions d
WHERE NOT EXISTS (SELECT 1 FROM txn_updates u WHERE u.txn_id = d.txn_id)
UNION ALL
SELECT *, 'CORRECTION' FROM txn_updates
