-- Every parcel with each of its timetable rows, or once if it has none, in local time.
-- uses: sector_areas
SELECT p.id AS parcel_id, p.uuid, p.tracking_number, p.order_id, p.address_id,
       s.id AS sector_id, s.area, c.id AS container_id, c.user_id, c.container_class AS color,
       t.shipping_item_id IS NOT NULL AS scanned,
       t.timestamp_created + INTERVAL 9 HOUR AS created,
       t.timestamp_boxassigned + INTERVAL 9 HOUR AS boxed,
       t.timestamp_outfordelivery + INTERVAL 9 HOUR AS departed,
       t.timestamp_delivery_complete + INTERVAL 9 HOUR AS completed,
       t.timestamp_delivery_incomplete + INTERVAL 9 HOUR AS failed,
       coalesce(s.allowed = 1 AND s.code <> '취소', false) AS in_service
FROM shipping_shippingitem p
LEFT JOIN shipping_shippingitemtimetable t ON t.shipping_item_id = p.id
LEFT JOIN sector_areas s ON s.id = p.designated_sector_id
LEFT JOIN shipping_container c ON c.id = p.shipping_container_id
