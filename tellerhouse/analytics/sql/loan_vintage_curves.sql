-- Late loans per product, quarter of disbursal and age.
SELECT *, CAST(late_outstanding AS DOUBLE) / CAST(nullif(principal, 0) AS DOUBLE) AS late_share
FROM (
    SELECT product, CAST(date_trunc('quarter', disbursed) AS DATE) AS vintage,
           CAST(date_diff('month', disbursed, extract_date) AS INTEGER) AS months_on_book, count(*) AS loan_rows,
           CAST(coalesce(sum(principal), 0) AS DECIMAL(28, 2)) AS principal, count(*) FILTER (late) AS late_rows,
           CAST(coalesce(sum(outstanding) FILTER (late), 0) AS DECIMAL(28, 2)) AS late_outstanding
    FROM (
        SELECT *, TRY_CAST(regexp_extract(disbursed_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS disbursed,
               dpd > 30 AND status IS DISTINCT FROM 'CLOSED' AS late
        FROM loan_extracts
    )
    WHERE disbursed <= extract_date
    GROUP BY ALL
)
