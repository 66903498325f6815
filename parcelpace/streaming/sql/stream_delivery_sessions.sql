-- uses: completions
WITH marked AS (
    SELECT *, completed - INTERVAL 30 MINUTE
              > lag(completed) OVER (PARTITION BY user_id ORDER BY completed) AS starts_anew
    FROM completions
    WHERE user_id IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (starts_anew) OVER (PARTITION BY user_id ORDER BY completed) AS nth
    FROM marked
)
SELECT user_id, min(completed) AS session_start, max(completed) AS session_end,
       count(*) AS completions
FROM numbered
GROUP BY user_id, nth
