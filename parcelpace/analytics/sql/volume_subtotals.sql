-- uses: earliest_times
WITH counted AS (
    SELECT area, sector_id, lower(dayname(departed)) AS day, completed
    FROM earliest_times
    WHERE departed IS NOT NULL AND area IS NOT NULL
)
SELECT 'sector_day' AS level, area, sector_id, day, count(*) AS parcels,
       count(completed) AS delivered,
       count(*) / sum(count(*)) OVER (PARTITION BY sector_id) AS share
FROM counted GROUP BY area, sector_id, day
UNION ALL
SELECT 'sector', area, sector_id, NULL, count(*), count(completed),
       count(*) / sum(count(*)) OVER (PARTITION BY area)
FROM counted GROUP BY area, sector_id
UNION ALL
SELECT 'area', area, NULL, NULL, count(*), count(completed), count(*) / sum(count(*)) OVER ()
FROM counted GROUP BY area
UNION ALL
SELECT 'total', NULL, NULL, NULL, count(*), count(completed), 1
FROM counted HAVING count(*) > 0
