-- Applying corrections to a plan gives the same rows as merging them into a stored table.
-- uses: upsert_corrections
SELECT * FROM upsert_corrections
