-- The rounds that took a positive time.
-- uses: service_history
SELECT *
FROM service_history
WHERE deliveries_seconds > 0
