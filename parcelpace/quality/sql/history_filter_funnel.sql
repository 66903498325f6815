-- uses: judged_scans, all_rounds, service_history
WITH rules AS (
    SELECT unnest(range(1, 13))::INT AS step,
           unnest(['no_timetable', 'no_sector_or_container', 'unusable_sector', 'not_delivered',
                   'outside_dates', 'outside_hours', 'excluded_driver', 'several_areas',
                   'volume_limits', 'too_slow', 'split_driver_day', 'kept']) AS rule
), assigned AS (
    SELECT CASE WHEN NOT scanned THEN 1
                WHEN sector_id IS NULL OR container_id IS NULL THEN 2
                WHEN NOT in_service THEN 3
                WHEN NOT delivered THEN 4
                WHEN NOT in_dates THEN 5
                WHEN NOT in_service_hours THEN 6
                WHEN user_id IS NULL OR user_id = 464 THEN 7
           END AS step, 1 AS n
    FROM judged_scans
    UNION ALL
    SELECT CASE WHEN areas > 1 THEN 8
                WHEN deliveries NOT BETWEEN 15 AND 69 THEN 9
                WHEN time_per_delivery > 1200 THEN 10
                WHEN (SELECT count(*) FROM service_history h
                      WHERE h.date = r.date AND h.user_id = r.user_id) > 1 THEN 11
                ELSE 12
           END, parcel_rows
    FROM all_rounds r
)
SELECT step, rule, coalesce(sum(n), 0)::BIGINT AS parcel_rows,
       (sum(parcel_rows) OVER (ORDER BY step DESC) - parcel_rows)::BIGINT AS remaining_rows
FROM rules
LEFT JOIN assigned USING (step)
GROUP BY step, rule
