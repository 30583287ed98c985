-- Customers with their age and age band.
SELECT *,
       CASE WHEN age IS NULL OR age < 18 OR age >= 60 THEN '60+' WHEN age >= 45 THEN '45-59' WHEN age >= 35 THEN '35-44'
            WHEN age >= 25 THEN '25-34' ELSE '18-24' END AS age_band
FROM (SELECT *, 2026 - dob_year AS age FROM bank_customers)
