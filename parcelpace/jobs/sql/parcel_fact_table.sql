-- uses: earliest_times
SELECT parcel_id, created::DATE AS created_date, s.id AS shop_id, area, user_id, color,
       departed AS departed_local, completed AS completed_local,
       date_sub('second', departed, completed) AS delivery_seconds, timetable_rows,
       a.id IS NOT NULL AS has_address, b.id IS NOT NULL AS has_pickup_batch
FROM earliest_times p
LEFT JOIN order_order o ON o.id = p.order_id
LEFT JOIN shop_shop s ON s.id = o.shop_id
LEFT JOIN location_address a ON a.id = p.address_id
LEFT JOIN route_pickupbatch b ON b.id = p.pickup_batch_id
