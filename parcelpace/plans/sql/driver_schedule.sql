-- uses: scheduled_riders
SELECT * EXCLUDE (rider_id)
FROM scheduled_riders
