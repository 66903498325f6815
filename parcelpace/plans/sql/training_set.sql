-- uses: coded_area_days
SELECT * EXCLUDE (trained)
FROM coded_area_days
WHERE trained
