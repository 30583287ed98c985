-- Each customer's successful totals and preferred channel.
-- uses: owned_ledger
WITH paid AS (SELECT * FROM owned_ledger WHERE status = 'SUCCESS')
SELECT customer_id, count(txn_id) AS txn_count,
       CAST(coalesce(sum(amount) FILTER (txn_type = 'DEBIT'), 0) AS DECIMAL(28, 2)) AS debit_amount,
       CAST(coalesce(sum(amount) FILTER (txn_type = 'CREDIT'), 0) AS DECIMAL(28, 2)) AS credit_amount,
       coalesce((SELECT channel FROM paid WHERE customer_id = p.customer_id
                 GROUP BY channel ORDER BY count(txn_id) DESC, channel NULLS FIRST LIMIT 1), 'NONE')
           AS preferred_channel,
       max(txn_ts) AS last_txn_ts
FROM paid p
GROUP BY customer_id
