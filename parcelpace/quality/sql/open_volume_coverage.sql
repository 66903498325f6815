-- uses: open_volume, area_day_rollup, driver_schedule, median_available_time
WITH blue AS (SELECT area FROM driver_schedule WHERE type = 'BLUE' AND area IS NOT NULL)
SELECT area, open_rows, deliveries,
       CASE WHEN area IS NULL THEN 'no_area'
            WHEN area NOT IN (SELECT area FROM area_day_rollup) THEN 'unknown_area'
            WHEN day NOT IN (SELECT day FROM area_day_rollup) THEN 'unknown_day'
            WHEN area IN (FROM blue) THEN 'blue'
            WHEN available_delivery_time IS NULL THEN 'no_available_time'
            ELSE 'planned'
       END AS verdict,
       coalesce(area NOT IN (FROM blue) AND replace(area, '_', '') IN (FROM blue), false)
           AS blue_missed
FROM (
    SELECT area, day, count(*) AS open_rows, count(uuid) AS deliveries FROM open_volume GROUP BY ALL
)
LEFT JOIN median_available_time USING (area, day)
