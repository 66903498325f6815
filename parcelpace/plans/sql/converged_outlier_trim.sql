-- uses: fenced_available_times
WITH RECURSIVE trimmed AS (
    SELECT area, count(*) AS driver_days, 0 AS passes, list(seconds) AS times
    FROM fenced_available_times
    GROUP BY area
    UNION ALL
    SELECT area, driver_days, passes + 1, inside
    FROM (
        SELECT *, [x FOR x IN times
                   IF x BETWEEN q[1] - 1.5 * (q[2] - q[1]) AND q[2] + 1.5 * (q[2] - q[1])] AS inside
        FROM (SELECT *, list_aggregate(times, 'quantile_cont', [0.25, 0.75]) AS q FROM trimmed)
    )
    WHERE len(inside) < len(times)
)
SELECT area, driver_days, len(times) AS kept, passes, list_min(times) AS min_kept,
       list_median(times) AS median_kept, list_max(times) AS max_kept
FROM trimmed
QUALIFY passes = max(passes) OVER (PARTITION BY area)
