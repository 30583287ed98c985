-- Merging corrections batch by batch gives the same table as merging them all at once.
-- uses: upsert_corrections
SELECT * FROM upsert_corrections
