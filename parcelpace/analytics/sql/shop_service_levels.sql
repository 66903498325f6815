-- uses: earliest_times, order_requests, run_clock
SELECT shop_id, date_trunc('month', delivery_date)::DATE AS month, count(*) AS parcels,
       count(*) FILTER (completed::DATE <= delivery_date) AS on_time,
       count(*) FILTER (completed::DATE > delivery_date) AS late,
       count(*) FILTER (completed IS NULL) AS undelivered, on_time / parcels AS on_time_rate,
       avg(completed::DATE - delivery_date) FILTER (completed::DATE > delivery_date)
           AS mean_days_late
FROM earliest_times p
JOIN order_requests o ON o.id = p.order_id
WHERE shop_id IN (SELECT id FROM shop_shop) AND delivery_date < (SELECT run_date FROM run_clock)
GROUP BY shop_id, month
