-- All area-days with their codes, and whether training keeps them.
-- uses: area_day_rollup, area_day_outliers
SELECT date, area, day,
       (dense_rank() OVER (ORDER BY area) - 1)::INT AS area_code,
       (dense_rank() OVER (ORDER BY day) - 1)::INT AS day_code,
       deliveries, deliveries_seconds, reason IS NULL AS trained
FROM area_day_rollup
LEFT JOIN area_day_outliers USING (date, area)
