-- Accounts grouped by chains of shared devices.
-- uses: live_ledger
WITH RECURSIVE used AS (
    SELECT account_id, device_id,
           CASE WHEN txn_id IN (SELECT txn_id FROM fraud_labels WHERE is_fraud = 1) THEN txn_id END AS fraud_id
    FROM live_ledger WHERE account_id IS NOT NULL AND device_id IS NOT NULL
    GROUP BY ALL
), connected (account_id, other) AS (
    SELECT account_id, account_id FROM used
    UNION
    SELECT c.account_id, b.account_id
    FROM connected c JOIN used a ON a.account_id = c.other JOIN used b USING (device_id)
), members AS (
    SELECT account_id, min(other) AS ring_id FROM connected GROUP BY ALL
)
SELECT account_id, rings.*
FROM members
JOIN (
    SELECT ring_id, count(DISTINCT account_id) AS ring_accounts, count(DISTINCT device_id) AS ring_devices,
           count(DISTINCT fraud_id) AS ring_fraud_txns
    FROM members JOIN used USING (account_id)
    GROUP BY ALL
) rings USING (ring_id)
