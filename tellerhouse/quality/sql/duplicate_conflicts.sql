-- The transactions that were resent with different content.
WITH conflicting AS (
    SELECT txn_id, count(*) AS copies,
           count(DISTINCT (account_id, txn_ts, amount, currency, channel, merchant_category, txn_type,
                           counterparty_account, status, device_id, city)) AS variants,
           min(file_name) AS first_file, max(file_name) AS last_file
    FROM raw_txns
    GROUP BY txn_id
    HAVING variants > 1
), differing AS (
    SELECT txn_id, column_name
    FROM (SELECT * EXCLUDE (file_name) REPLACE (CAST(amount AS VARCHAR) AS amount) FROM raw_txns)
    UNPIVOT INCLUDE NULLS (content FOR column_name IN (COLUMNS(* EXCLUDE (txn_id))))
    GROUP BY ALL
    HAVING count(DISTINCT [content]) > 1
)
SELECT txn_id, copies, variants, string_agg(column_name, ',' ORDER BY ordinal_position) AS differing_columns,
       first_file, last_file
FROM conflicting
JOIN differing USING (txn_id)
JOIN (SELECT * FROM information_schema.columns WHERE table_name = 'raw_txns') USING (column_name)
GROUP BY ALL
