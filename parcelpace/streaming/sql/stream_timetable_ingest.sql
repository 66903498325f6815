SELECT DISTINCT *, (timestamp_created + INTERVAL 9 HOUR)::DATE AS created_date
FROM shipping_shippingitemtimetable
WHERE shipping_item_id IS NOT NULL
