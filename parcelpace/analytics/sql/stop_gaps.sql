-- uses: evening_deliveries
SELECT date, user_id, count(*) AS stops, median(gap) AS median_gap, max(gap) AS longest_gap,
       count(*) FILTER (gap > 1200) AS breaks,
       coalesce(sum(gap) FILTER (gap > 1200), 0)::BIGINT AS break_seconds
FROM (
    SELECT date, user_id,
           date_sub('second', lag(stop) OVER (PARTITION BY date, user_id ORDER BY stop), stop)
               AS gap
    FROM (
        SELECT DISTINCT date, user_id, completed_local AS stop
        FROM evening_deliveries
        WHERE in_service_hours AND user_id IS NOT NULL
    )
)
GROUP BY ALL
