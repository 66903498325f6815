-- uses: earliest_times, run_clock
SELECT parcel_id, area,
       CASE WHEN failed IS NOT NULL THEN 'failed'
            WHEN departed IS NOT NULL THEN 'out'
            WHEN boxed IS NOT NULL THEN 'boxed'
            ELSE 'created'
       END AS status,
       date_sub('day', created, (SELECT run_time FROM run_clock)) AS days_waiting, user_id
FROM earliest_times
WHERE completed IS NULL AND allowed = 1 AND code <> '취소'
  AND created < (SELECT run_time - INTERVAL 72 HOUR FROM run_clock)
