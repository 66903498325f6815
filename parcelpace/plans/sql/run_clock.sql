-- The local time of the run.
SELECT TIMESTAMP '2024-06-14 12:10:00' AS run_time,
       run_time::DATE AS run_date,
       lower(dayname(run_time)) AS run_day
