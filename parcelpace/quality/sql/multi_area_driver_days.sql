-- uses: evening_deliveries
SELECT date, user_id, count(*) AS area_count, list(area ORDER BY area) AS areas,
       sum(n)::BIGINT AS parcel_rows, first(area ORDER BY n DESC, area) AS main_area,
       max(n) AS main_area_rows
FROM (
    SELECT date, user_id, area, count(*) AS n
    FROM evening_deliveries
    WHERE in_service_hours AND user_id IS NOT NULL
    GROUP BY ALL
)
GROUP BY date, user_id
HAVING count(*) > 1
