-- Each field that a correction changed.
-- uses: dedup_transactions
WITH old AS (
    FROM (SELECT * EXCLUDE (file_name, copies) REPLACE (CAST(amount AS VARCHAR) AS amount) FROM dedup_transactions)
    UNPIVOT INCLUDE NULLS (old_value FOR column_name IN (COLUMNS(* EXCLUDE (txn_id))))
), new AS (
    FROM (SELECT * REPLACE (CAST(amount AS VARCHAR) AS amount) FROM txn_updates)
    UNPIVOT INCLUDE NULLS (new_value FOR column_name IN (COLUMNS(* EXCLUDE (txn_id))))
)
SELECT DISTINCT txn_id, column_name, old_value, new_value
FROM old JOIN new USING (txn_id, column_name)
WHERE old_value IS DISTINCT FROM new_value
