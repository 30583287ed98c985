-- The delivered transactions, with the date in their file's name.
SELECT *, TRY_CAST(regexp_extract(file_name, 'dt=(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS ingest_date FROM raw_txns
