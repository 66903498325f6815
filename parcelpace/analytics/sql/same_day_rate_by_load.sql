-- uses: earliest_times
SELECT (carried // 10 * 10)::INT AS load_band, hour(started)::INT AS start_hour,
       count(*) AS driver_days, sum(carried)::BIGINT AS parcels, sum(in_time)::BIGINT AS same_day,
       sum(in_time) / sum(carried) AS same_day_rate
FROM (
    SELECT count(*) AS carried, min(departed) AS started,
           count(*) FILTER (completed::DATE <= departed::DATE) AS in_time
    FROM earliest_times
    WHERE departed IS NOT NULL AND user_id <> 464
    GROUP BY user_id, departed::DATE
)
GROUP BY ALL
