-- Loading delivery by delivery ends with the rows of a full rebuild.
-- uses: silver_transactions
SELECT * FROM silver_transactions
