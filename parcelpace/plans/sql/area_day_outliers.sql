-- uses: area_day_rollup
WITH by_unit AS (
    SELECT date, area, deliveries_seconds, deliveries_seconds / deliveries AS value,
           quantile_cont(value, [0.25, 0.75]) OVER () AS q,
           q[1] - 1.5 * (q[2] - q[1]) AS lower_bound, q[2] + 1.5 * (q[2] - q[1]) AS upper_bound
    FROM area_day_rollup
    WHERE deliveries > 50
), by_total AS (
    SELECT date, area, deliveries_seconds::DOUBLE AS total,
           quantile_cont(total, [0.25, 0.75]) OVER () AS t,
           t[1] - 1.5 * (t[2] - t[1]) AS lowest, t[2] + 1.5 * (t[2] - t[1]) AS highest
    FROM by_unit
    WHERE value BETWEEN lower_bound AND upper_bound
)
SELECT date, area, 'unit_time' AS reason, value, lower_bound, upper_bound
FROM by_unit WHERE value NOT BETWEEN lower_bound AND upper_bound
UNION ALL
SELECT date, area, 'total_time', total, lowest, highest
FROM by_total WHERE total NOT BETWEEN lowest AND highest
UNION ALL
SELECT date, area, 'low_volume', deliveries, 50, NULL
FROM area_day_rollup WHERE deliveries <= 50
