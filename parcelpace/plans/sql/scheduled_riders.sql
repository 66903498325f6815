-- The driver schedule with the rider behind each row.
-- uses: dispatch_lists, sector_areas, run_clock
SELECT d.requested_date AS date, h.bunny_color AS type, s.code, d.dispatch_status, r.fullname,
       replace(s.area, '_', '') AS area, h.rider_id
FROM dispatch_lists d
JOIN dispatch_schedule h ON h.id = d.schedule_id AND h.bunny_color <> 'OFFROAD'
JOIN auth_user u ON u.id = h.rider_id
JOIN user_profile_rider r ON r.user_id = u.id
JOIN sector_areas s ON s.id = d.sector_ids[1]
WHERE d.standing AND d.requested_date = (SELECT run_date FROM run_clock)
