-- The accounts that each fraudulent transfer can have reached through rapid onward transfers.
-- uses: internal_transfers
WITH RECURSIVE arrivals (fraud_txn_id, account_id, arrived, hops) AS (
    SELECT txn_id, payee, txn_ts, 1 FROM internal_transfers WHERE is_fraud AND txn_ts IS NOT NULL
    UNION
    SELECT a.fraud_txn_id, t.payee, t.txn_ts, a.hops + 1
    FROM arrivals a
    JOIN internal_transfers t
        ON t.payer = a.account_id AND t.txn_ts > a.arrived AND t.txn_ts <= a.arrived + INTERVAL 1 HOUR
)
SELECT fraud_txn_id, account_id, min(hops) AS hops, min(arrived) AS first_reached_ts FROM arrivals GROUP BY ALL
