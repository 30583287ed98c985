-- Every paying customer scored on recency, frequency and amount.
-- uses: owned_ledger
SELECT *,
       CAST(1 + 5 * (rank() OVER (ORDER BY last_txn_date) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY txn_count) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY debit_amount) - 1) // count(*) OVER () AS INTEGER) AS monetary_score
FROM (
    SELECT customer_id, max(txn_date) AS last_txn_date, count(*) AS txn_count,
           CAST(sum(amount) AS DECIMAL(28, 2)) AS debit_amount
    FROM owned_ledger
    WHERE status = 'SUCCESS' AND txn_type = 'DEBIT' AND amount > 0 AND txn_ts IS NOT NULL
    GROUP BY ALL
)
