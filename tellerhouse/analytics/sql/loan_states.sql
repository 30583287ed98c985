-- Every loan's class in every extract, OUT included.
WITH extracts AS (
    SELECT extract_date, lead(extract_date) OVER (ORDER BY extract_date) AS next_date
    FROM (SELECT DISTINCT extract_date FROM loan_extracts)
), arrears AS (
    SELECT loan_id, extract_date, max(dpd) AS dpd FROM loan_extracts WHERE status = 'ACTIVE' AND dpd >= 0 GROUP BY ALL
)
SELECT loan_id, extract_date, next_date, dpd,
       CASE WHEN dpd IS NULL THEN 'OUT' WHEN dpd = 0 THEN 'STANDARD' WHEN dpd > 90 THEN 'NPA'
            ELSE 'SMA-' || ((dpd - 1) // 30) END AS asset_class
FROM (SELECT DISTINCT loan_id FROM loan_extracts WHERE loan_id IS NOT NULL)
JOIN extracts ON true
LEFT JOIN arrears USING (loan_id, extract_date)
