-- uses: coded_area_days
SELECT feature, value, code, count(*) AS rollup_rows, count(*) FILTER (trained) AS training_rows
FROM (
    SELECT 'area' AS feature, area AS value, area_code AS code, trained FROM coded_area_days
    UNION ALL
    SELECT 'day', day, day_code, trained FROM coded_area_days
)
GROUP BY ALL
