-- uses: earliest_times
SELECT area, stage, count(*) FILTER (seconds >= 0) AS parcels,
       count(*) FILTER (seconds < 0) AS negative,
       quantile_cont(seconds, 0.5) FILTER (seconds >= 0) AS median_seconds,
       quantile_cont(seconds, 0.9) FILTER (seconds >= 0) AS p90_seconds,
       max(seconds) FILTER (seconds >= 0) AS max_seconds
FROM (
    SELECT area, unnest(['to_box', 'to_departure', 'to_door']) AS stage,
           unnest([date_sub('second', created, boxed), date_sub('second', boxed, departed),
                   date_sub('second', departed, completed)]) AS seconds
    FROM earliest_times
)
WHERE area IS NOT NULL AND seconds IS NOT NULL
GROUP BY ALL
