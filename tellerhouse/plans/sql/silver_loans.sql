-- Loans with their asset class.
SELECT *,
       CASE WHEN status = 'CLOSED' THEN 'CLOSED' WHEN dpd > 90 THEN 'NPA' WHEN dpd > 0 THEN 'SMA-' || ((dpd - 1) // 30)
            WHEN dpd = 0 THEN 'STANDARD' END AS asset_class
FROM loans
