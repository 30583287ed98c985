-- The published table's oldest snapshot, and its size then and now.
-- uses: spend_report_run
SELECT snapshot_count, oldest_snapshot_id, oldest_rows, latest_rows FROM spend_report_run
