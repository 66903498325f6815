-- Each distinct completion of an existing parcel, in local time.
-- uses: parcel_scans
SELECT DISTINCT parcel_id, order_id, area, user_id, completed
FROM parcel_scans
WHERE completed IS NOT NULL
