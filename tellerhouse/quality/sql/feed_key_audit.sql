-- Whether each feed's first column is its key.
WITH keyed (feed, key, content) AS (
    SELECT 'raw_txns', txn_id, to_json(t) FROM (SELECT * EXCLUDE (file_name) FROM raw_txns) t
    UNION ALL SELECT 'txn_updates', txn_id, to_json(t) FROM txn_updates t
    UNION ALL SELECT 'accounts', account_id, to_json(t) FROM accounts t
    UNION ALL SELECT 'fraud_labels', txn_id, to_json(t) FROM fraud_labels t
    UNION ALL SELECT 'bank_customers', customer_id, to_json(t) FROM bank_customers t
    UNION ALL SELECT 'loans', loan_id, to_json(t) FROM loans t
    UNION ALL SELECT 'cards', card_id, to_json(t) FROM cards t
    UNION ALL SELECT 'branches', branch_code, to_json(t) FROM branches t
)
SELECT feed, CAST(sum(copies) AS BIGINT) AS row_count,
       CAST(coalesce(sum(copies) FILTER (key IS NULL), 0) AS BIGINT) AS null_key_rows, count(*) AS distinct_keys,
       row_count - distinct_keys AS surplus_rows, count(*) FILTER (variants > 1) AS conflicting_keys,
       surplus_rows = 0 AS key_is_unique
FROM (SELECT feed, key, count(*) AS copies, count(DISTINCT content) AS variants FROM keyed GROUP BY ALL)
GROUP BY feed
