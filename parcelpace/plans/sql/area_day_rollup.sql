-- uses: unrepeated_driver_days
SELECT date, area, day, sum(deliveries)::BIGINT AS deliveries,
       sum(seconds)::BIGINT AS deliveries_seconds, count(*) AS drivers
FROM unrepeated_driver_days
WHERE history = 'service'
GROUP BY ALL
