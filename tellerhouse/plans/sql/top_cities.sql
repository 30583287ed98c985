-- The ten cities with the highest spend.
-- uses: city_spend
SELECT * FROM city_spend ORDER BY total_amount DESC NULLS LAST, city NULLS FIRST LIMIT 10
