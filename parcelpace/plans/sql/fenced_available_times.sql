-- Whole driver-days of the available-time history, with their area's fence.
-- uses: unrepeated_driver_days
SELECT area, day, seconds,
       quantile_cont(seconds, 0.25) OVER (PARTITION BY area) AS q1,
       quantile_cont(seconds, 0.75) OVER (PARTITION BY area) AS q3,
       q1 - 1.5 * (q3 - q1) AS lower_bound, q3 + 1.5 * (q3 - q1) AS upper_bound,
       seconds BETWEEN lower_bound AND upper_bound AS kept
FROM unrepeated_driver_days
WHERE history = 'available'
