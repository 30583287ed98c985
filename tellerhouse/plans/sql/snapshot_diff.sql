-- The transactions whose rows differ between the oldest and the latest snapshot.
-- uses: snapshot_rows
WITH compared AS (
    SELECT txn_id, amount, status, commit_no = 1 AS is_oldest, is_latest,
           struct_pack(account_id, txn_ts, amount, currency, channel, merchant_category, txn_type, counterparty_account,
                       status, device_id, city) AS content
    FROM snapshot_rows
    WHERE commit_no = 1 OR is_latest
)
SELECT txn_id,
       CASE WHEN NOT bool_or(is_oldest) THEN 'INSERT' WHEN NOT bool_or(is_latest) THEN 'DELETE' ELSE 'UPDATE' END
           AS change_type,
       count(*) FILTER (is_oldest) AS old_rows, count(*) FILTER (is_latest) AS new_rows,
       CAST(sum(amount) FILTER (is_oldest) AS DECIMAL(28, 2)) AS old_amount,
       CAST(sum(amount) FILTER (is_latest) AS DECIMAL(28, 2)) AS new_amount,
       min(status) FILTER (is_oldest) AS old_status, min(status) FILTER (is_latest) AS new_status
FROM compared
GROUP BY txn_id
HAVING list_sort(list(content) FILTER (is_oldest)) IS DISTINCT FROM list_sort(list(content) FILTER (is_latest))
