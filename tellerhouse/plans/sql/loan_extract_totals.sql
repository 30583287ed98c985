-- What each version of the silver loans holds once every extract has overwritten the table.
SELECT CAST(row_number() OVER (ORDER BY extract_date) AS INTEGER) AS version_no, extract_date, count(*) AS row_count,
       count(*) FILTER (dpd > 90 AND status IS DISTINCT FROM 'CLOSED') AS npa_rows,
       CAST(coalesce(sum(outstanding), 0) AS DECIMAL(28, 2)) AS outstanding
FROM loan_extracts
GROUP BY extract_date
