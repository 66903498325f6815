-- uses: service_history, paced_rounds, median_available_time
SELECT area, day, coalesce(n, 0) AS rounds, pace AS time_per_delivery,
       coalesce(m.available_delivery_time, 0) AS available_delivery_time,
       coalesce(floor(m.available_delivery_time / pace), 0)::BIGINT AS max_shipping
FROM (
    SELECT DISTINCT area, lower(dayname(date + unnest(range(7))::INT)) AS day FROM service_history
)
LEFT JOIN (
    SELECT area, day, count(*) AS n, median(time_per_delivery) AS pace
    FROM paced_rounds
    GROUP BY ALL
) USING (area, day)
LEFT JOIN median_available_time m USING (area, day)
