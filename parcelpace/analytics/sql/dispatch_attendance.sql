-- uses: parcel_scans, run_clock
SELECT date, count(*) FILTER (confirmed AND drove) AS attended,
       count(*) FILTER (drove IS NULL) AS no_shows,
       count(*) FILTER (confirmed IS NULL) AS unplanned,
       attended / nullif(attended + no_shows, 0) AS attendance_rate
FROM (
    SELECT DISTINCT requested_date AS date, rider_id AS user_id, true AS confirmed
    FROM dispatch_dispatch d
    JOIN dispatch_schedule s ON s.id = d.schedule_id
    WHERE dispatch_status = 'CONFIRMED' AND bunny_color <> 'OFFROAD'
)
FULL JOIN (SELECT DISTINCT departed::DATE AS date, user_id, true AS drove FROM parcel_scans)
    USING (date, user_id)
WHERE user_id IS NOT NULL AND date < (SELECT run_date FROM run_clock)
GROUP BY date
