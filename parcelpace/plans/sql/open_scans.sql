-- The scan rows that make a parcel part of tonight's work.
-- uses: parcel_scans, order_requests, run_clock
SELECT p.*
FROM parcel_scans p
JOIN order_requests o ON o.id = p.order_id
WHERE p.completed IS NULL
  AND p.created >= (SELECT run_time - INTERVAL 72 HOUR FROM run_clock)
  AND o.shop_id IN (SELECT id FROM shop_shop WHERE id NOT IN (1, 3))
  AND o.delivery_date IS DISTINCT FROM (SELECT run_date + 1 FROM run_clock)
