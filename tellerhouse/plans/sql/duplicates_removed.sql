-- Rows delivered, dropped as duplicates and left after corrections.
-- uses: silver_audit
SELECT * FROM silver_audit WHERE metric IN ('raw_rows', 'duplicates_removed', 'rows_after_corrections')
