-- uses: earliest_times, run_clock
SELECT run::DATE AS run_date, area, count(*) AS open_parcels,
       count(*) FILTER (created > run - INTERVAL 24 HOUR) AS under_1_day,
       count(*) FILTER (created BETWEEN run - INTERVAL 72 HOUR AND run - INTERVAL 24 HOUR)
           AS days_1_to_3,
       count(*) FILTER (created < run - INTERVAL 72 HOUR) AS over_3_days
FROM earliest_times
JOIN (SELECT run_time - to_days(unnest(range(91))::INT) AS run FROM run_clock)
    ON created <= run AND coalesce(completed, 'infinity') > run
GROUP BY run, area
