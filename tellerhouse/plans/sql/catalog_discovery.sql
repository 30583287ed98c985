-- The columns and sizes of the four published tables.
-- uses: live_ledger
WITH published (namespace_name, table_name, source, row_count) AS (
    SELECT 'bronze', 'accounts', 'accounts', count(*) FROM accounts
    UNION ALL SELECT 'bronze', 'loans', 'loans', count(*) FROM loans
    UNION ALL SELECT 'bronze', 'cards', 'cards', count(*) FROM cards
    UNION ALL SELECT 'silver', 'txns', 'ledger_txns', count(*) FROM live_ledger
)
SELECT p.namespace_name, p.table_name, c.column_name, CAST(c.ordinal_position AS INTEGER) AS column_no,
       CASE WHEN c.data_type = 'VARCHAR' THEN 'string' WHEN c.data_type = 'INTEGER' THEN 'int'
            WHEN c.data_type LIKE 'TIMESTAMP%' THEN 'timestamp' ELSE lower(c.data_type) END AS data_type,
       p.row_count
FROM published p
JOIN information_schema.columns c ON c.table_name = p.source
WHERE c.column_name NOT LIKE '%snapshot_id'
