-- uses: completions
SELECT area, window_start, count(*) AS completions
FROM (
    SELECT area,
           time_bucket(INTERVAL 30 MINUTE, completed) - to_minutes(unnest([0, 30])) AS window_start
    FROM completions
)
GROUP BY ALL
