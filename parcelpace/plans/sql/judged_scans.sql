-- Parcel scans with the verdict of each row rule of the histories.
-- uses: parcel_scans, run_clock
SELECT *, departed::DATE AS date, lower(dayname(departed)) AS day,
       departed IS NOT NULL AND completed IS NOT NULL AND failed IS NULL AS delivered,
       run_date - departed::DATE BETWEEN 0 AND 90 AS in_dates,
       completed::TIME BETWEEN '17:00' AND '23:59:59' AS by_midnight,
       departed::TIME BETWEEN '17:00' AND '20:00' AND (by_midnight OR hour(completed) < 3)
           AS in_service_hours,
       departed::TIME BETWEEN '17:00' AND '21:00' AND by_midnight AS in_available_hours,
       in_service AND container_id IS NOT NULL AND delivered AND in_dates AS usable
FROM (SELECT *, (SELECT run_date FROM run_clock) AS run_date FROM parcel_scans)
