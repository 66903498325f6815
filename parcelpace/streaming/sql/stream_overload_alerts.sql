-- uses: parcel_scans
SELECT user_id, date, count(*) AS parcels, list(earliest ORDER BY earliest)[70] AS reached_at
FROM (
    SELECT user_id, departed::DATE AS date, parcel_id, min(departed) AS earliest
    FROM parcel_scans
    WHERE departed IS NOT NULL AND user_id <> 464
    GROUP BY ALL
)
GROUP BY user_id, date
HAVING count(*) >= 70
