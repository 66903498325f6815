-- uses: earliest_times
SELECT area, count(*) AS parcels, count(failed) AS failed,
       count(*) FILTER (completed >= failed AND completed::DATE = failed::DATE)
           AS recovered_same_day,
       count(*) FILTER (completed::DATE > failed::DATE) AS recovered_later,
       count(failed) FILTER (completed IS NULL) AS unrecovered,
       count(*) FILTER (completed < failed) AS completed_before_failure,
       avg(completed::DATE - failed::DATE) FILTER (completed::DATE > failed::DATE)
           AS mean_days_later
FROM earliest_times
WHERE departed IS NOT NULL AND allowed = 1 AND code <> '취소'
GROUP BY area
