-- uses: open_volume, area_day_rollup, training_set, median_available_time
SELECT area, day, deliveries, pace AS predicted_time_per_delivery,
       coalesce(m.available_delivery_time, 0) AS available_delivery_time,
       coalesce(floor(m.available_delivery_time / pace), 0)::BIGINT AS max_shipping
FROM (SELECT area, day, count(uuid) AS deliveries FROM open_volume GROUP BY ALL)
LEFT JOIN (
    SELECT area, nullif(sum(deliveries_seconds) / sum(deliveries), 0) AS pace
    FROM training_set
    GROUP BY area
) USING (area)
LEFT JOIN median_available_time m USING (area, day)
WHERE area IN (SELECT area FROM area_day_rollup) AND day IN (SELECT day FROM area_day_rollup)
