-- uses: paced_rounds
SELECT area, user_id, rounds, deliveries, seconds / deliveries AS pace,
       pace / (sum(seconds) OVER whole / sum(deliveries) OVER whole) AS relative_pace,
       rank() OVER (whole ORDER BY pace) AS pace_rank
FROM (
    SELECT area, user_id, count(*) AS rounds, sum(deliveries)::BIGINT AS deliveries,
           sum(deliveries_seconds) AS seconds
    FROM paced_rounds
    GROUP BY ALL
)
WINDOW whole AS (PARTITION BY area)
