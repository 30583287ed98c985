-- Every current transaction, tidied, with its owner and any reason to reject it.
-- uses: upsert_corrections, readable_times
SELECT t.txn_id, t.account_id, a.customer_id, a.branch_code, r.instant AS txn_ts,
       CAST(r.instant AS DATE) AS posting_date, t.amount, upper(trim(t.channel, ' ')) AS channel,
       CASE WHEN trim(t.merchant_category, ' ') <> '' THEN t.merchant_category ELSE 'UNKNOWN' END AS merchant_category,
       t.txn_type, t.status, t.record_source, t.city,
       CASE WHEN t.amount < 0 THEN 'NEGATIVE_AMOUNT' WHEN a.customer_id IS NULL THEN 'ORPHAN_ACCOUNT' END AS bad_reason
FROM upsert_corrections t
LEFT JOIN accounts a ON a.account_id = t.account_id
LEFT JOIN readable_times r ON r.written = t.txn_ts
