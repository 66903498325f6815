-- uses: paced_rounds, run_clock
SELECT area, count(*) FILTER (recent) AS recent_rounds,
       count(*) FILTER (NOT recent) AS earlier_rounds,
       median(time_per_delivery) FILTER (recent) AS recent_median,
       median(time_per_delivery) FILTER (NOT recent) AS earlier_median,
       max(abs(recent_share - earlier_share)) AS distance,
       distance > 1.36 * sqrt(1 / recent_rounds + 1 / earlier_rounds) AS drifted
FROM (
    SELECT *,
           sum(recent::INT) OVER so_far / nullif(sum(recent::INT) OVER whole, 0) AS recent_share,
           sum(1 - recent::INT) OVER so_far / nullif(sum(1 - recent::INT) OVER whole, 0)
               AS earlier_share
    FROM (SELECT *, date >= (SELECT run_date - 28 FROM run_clock) AS recent FROM paced_rounds)
    WINDOW whole AS (PARTITION BY area), so_far AS (PARTITION BY area ORDER BY time_per_delivery)
)
GROUP BY area
HAVING recent_rounds > 0 AND earlier_rounds > 0
