-- The current rows of the published table.
-- uses: ledger_versions
SELECT * FROM ledger_versions WHERE removed_snapshot_id IS NULL
