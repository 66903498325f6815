-- uses: earliest_times
WITH weeks AS (
    SELECT area, date_trunc('week', departed)::DATE AS week_start, count(*) AS parcels,
           count(*) FILTER (completed::DATE <= departed::DATE) AS same_day,
           count(*) FILTER (completed::DATE > departed::DATE) AS later,
           count(*) FILTER (completed IS NULL) AS undelivered, count(failed) AS failed,
           same_day / parcels AS same_day_rate
    FROM earliest_times
    WHERE departed IS NOT NULL AND allowed = 1 AND code <> '취소'
    GROUP BY area, week_start
)
SELECT w.*, earlier.same_day_rate AS previous_rate
FROM weeks w
LEFT JOIN weeks earlier ON earlier.area = w.area AND earlier.week_start = w.week_start - 7
