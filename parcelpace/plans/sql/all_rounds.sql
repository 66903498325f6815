-- The rounds of the service history before any is dropped for its areas, size or pace.
-- uses: judged_scans
SELECT date, area, user_id, color, day,
       count(tracking_number) AS deliveries,
       date_sub('second', min(departed), max(completed)) AS deliveries_seconds,
       deliveries_seconds / count(*) AS time_per_delivery,
       count(*) AS parcel_rows,
       count(DISTINCT area) OVER (PARTITION BY date, user_id) AS areas
FROM judged_scans
WHERE usable AND in_service_hours AND user_id <> 464
GROUP BY date, area, user_id, color, day
