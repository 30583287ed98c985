-- The silver transactions.
-- uses: silver_with_city
SELECT * EXCLUDE (city) FROM silver_with_city
