-- Every parcel once, with its earliest local time of each kind.
-- uses: sector_areas
SELECT p.id AS parcel_id, p.order_id, p.address_id, p.pickup_batch_id,
       s.id AS sector_id, s.code, s.allowed, s.area, c.user_id, c.container_class AS color,
       min(t.timestamp_created) + INTERVAL 9 HOUR AS created,
       min(t.timestamp_boxassigned) + INTERVAL 9 HOUR AS boxed,
       min(t.timestamp_outfordelivery) + INTERVAL 9 HOUR AS departed,
       min(t.timestamp_delivery_complete) + INTERVAL 9 HOUR AS completed,
       min(t.timestamp_delivery_incomplete) + INTERVAL 9 HOUR AS failed,
       count(t.shipping_item_id) AS timetable_rows
FROM shipping_shippingitem p
LEFT JOIN shipping_shippingitemtimetable t ON t.shipping_item_id = p.id
LEFT JOIN sector_areas s ON s.id = p.designated_sector_id
LEFT JOIN shipping_container c ON c.id = p.shipping_container_id
GROUP BY ALL
