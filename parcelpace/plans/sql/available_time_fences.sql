-- uses: fenced_available_times
SELECT area, count(*) AS driver_days, q1, q3, lower_bound, upper_bound,
       count(*) FILTER (seconds < lower_bound) AS too_low,
       count(*) FILTER (seconds > upper_bound) AS too_high,
       avg(seconds) FILTER (kept) AS kept_mean, median(seconds) FILTER (kept) AS kept_median
FROM fenced_available_times
GROUP BY ALL
