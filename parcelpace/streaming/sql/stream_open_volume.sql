-- uses: open_scans, completions
SELECT area, count(DISTINCT parcel_id) AS open_parcels,
       min(created) - INTERVAL 9 HOUR AS oldest_created
FROM open_scans
WHERE parcel_id NOT IN (SELECT parcel_id FROM completions)
GROUP BY area
