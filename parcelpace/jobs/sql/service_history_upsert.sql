-- uses: judged_scans, service_history
WITH stored AS (
    SELECT date, area, user_id, color, day, count(tracking_number) AS deliveries,
           date_sub('second', min(departed), max(completed)) AS deliveries_seconds,
           deliveries_seconds / count(*) AS time_per_delivery
    FROM judged_scans
    WHERE in_service AND delivered AND in_service_hours AND user_id <> 464
      AND date BETWEEN '2024-03-09' AND '2024-06-07' AND completed < '2024-06-07 21:00'
    GROUP BY date, area, user_id, color, day
    QUALIFY count(DISTINCT area) OVER (PARTITION BY date, user_id) = 1
        AND deliveries BETWEEN 15 AND 69 AND time_per_delivery <= 1200
)
SELECT a.*,
       CASE WHEN b.date IS NULL THEN 'inserted'
            WHEN a IS NOT DISTINCT FROM b THEN 'unchanged'
            ELSE 'updated'
       END AS change
FROM service_history a
LEFT JOIN stored b
    ON (a.date, a.area, a.user_id, a.color)
       IS NOT DISTINCT FROM (b.date, b.area, b.user_id, b.color)
UNION ALL
SELECT b.*, 'deleted'
FROM stored b
ANTI JOIN service_history a
    ON (a.date, a.area, a.user_id, a.color)
       IS NOT DISTINCT FROM (b.date, b.area, b.user_id, b.color)
