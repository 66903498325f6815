-- uses: service_history, available_time_history
SELECT *
FROM (
    SELECT 'service' AS history, date, user_id, area, day, deliveries, deliveries_seconds AS seconds
    FROM service_history
    UNION ALL
    SELECT 'available', date, user_id, area, day, deliveries, available_delivery_time
    FROM available_time_history
)
QUALIFY count(*) OVER (PARTITION BY history, date, user_id) = 1
