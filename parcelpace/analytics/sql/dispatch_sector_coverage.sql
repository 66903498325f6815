-- uses: dispatch_lists, sector_areas
SELECT requested_date, s.id AS sector_id, replace(s.area, '_', '') AS area,
       count(DISTINCT rider_id) AS riders,
       count(DISTINCT rider_id) FILTER (sector_ids[1] = s.id) AS main_riders
FROM (SELECT *, unnest(sector_ids) AS named FROM dispatch_lists) d
JOIN dispatch_schedule h ON h.id = d.schedule_id
JOIN sector_areas s ON s.id = d.named
WHERE standing AND requested_date IS NOT NULL AND rider_id IS NOT NULL AND bunny_color <> 'OFFROAD'
GROUP BY ALL
