-- uses: area_day_rollup, run_clock
SELECT g.area, g.date,
       coalesce(sum(r.deliveries) FILTER (r.date = g.date), 0)::BIGINT AS deliveries,
       coalesce(sum(r.deliveries) FILTER (r.date > g.date - 7), 0)::BIGINT AS deliveries_7d,
       coalesce(sum(r.deliveries), 0)::BIGINT AS deliveries_28d,
       sum(r.deliveries_seconds) FILTER (r.date > g.date - 7) / deliveries_7d AS pace_7d,
       sum(r.deliveries_seconds) / deliveries_28d AS pace_28d
FROM (
    SELECT DISTINCT area, (SELECT run_date FROM run_clock) - unnest(range(91))::INT AS date
    FROM area_day_rollup
) g
LEFT JOIN area_day_rollup r ON r.area = g.area AND r.date BETWEEN g.date - 27 AND g.date
GROUP BY g.area, g.date
