-- uses: run_clock, service_history, driver_schedule, available_time_history, open_volume
-- uses: area_capacity
SELECT true AS ok, 200 AS status, 'local' AS env, run_date AS workflow_date, run_day AS day,
       (SELECT count(*) FROM service_history) AS model_rows,
       (SELECT count(*) FROM driver_schedule) AS schedule_rows,
       (SELECT count(*) FROM available_time_history) AS time_rows,
       (SELECT count(*) FROM open_volume) AS shipping_rows,
       (SELECT count(*) FROM area_capacity) AS merged_rows
FROM run_clock
