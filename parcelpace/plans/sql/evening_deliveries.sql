-- uses: judged_scans
SELECT parcel_id, date, day, lower(dayname(boxed)) AS boxed_day, area, user_id,
       departed AS departed_local, completed AS completed_local,
       date_sub('second', departed, completed) AS seconds, in_service_hours, in_available_hours
FROM judged_scans
WHERE usable AND (in_service_hours OR in_available_hours)
