-- uses: evening_deliveries
SELECT date, area, mark, count(DISTINCT parcel_id) AS parcels_on_board,
       count(DISTINCT user_id) AS drivers_on_road
FROM (
    SELECT *, date + INTERVAL 17 HOUR + to_minutes(15 * unnest(range(41))) AS mark
    FROM evening_deliveries
    WHERE in_service_hours AND user_id IS NOT NULL
)
WHERE departed_local <= mark AND completed_local > mark
GROUP BY ALL
