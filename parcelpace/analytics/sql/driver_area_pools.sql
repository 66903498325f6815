-- uses: service_history
WITH RECURSIVE links AS (
    SELECT DISTINCT user_id, area FROM service_history
), neighbours AS (
    SELECT DISTINCT a.area, b.area AS other FROM links a JOIN links b USING (user_id)
), reach AS (
    SELECT area, other FROM neighbours
    UNION
    SELECT r.area, n.other FROM reach r JOIN neighbours n ON n.area = r.other
), area_pools AS (
    SELECT r.area, min(l.user_id) AS pool_id, count(DISTINCT l.user_id) AS pool_drivers,
           count(DISTINCT r.other) AS pool_areas
    FROM reach r JOIN links l ON l.area = r.other
    GROUP BY r.area
)
SELECT user_id, pool_id, pool_drivers, pool_areas, count(*) AS driver_areas
FROM links
JOIN area_pools USING (area)
GROUP BY ALL
