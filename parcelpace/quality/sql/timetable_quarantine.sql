SELECT t.*,
       CASE WHEN p.id IS NULL THEN 'no_parcel'
            WHEN timestamp_created IS NULL THEN 'no_creation'
            WHEN greatest(timestamp_created, timestamp_boxassigned, timestamp_outfordelivery,
                          timestamp_delivery_complete, timestamp_delivery_incomplete)
                 > TIMESTAMP '2024-06-14 03:10:00' THEN 'future'
            WHEN timestamp_outfordelivery IS NULL
                 AND (timestamp_delivery_complete IS NOT NULL
                      OR timestamp_delivery_incomplete IS NOT NULL) THEN 'no_departure'
            WHEN timestamp_boxassigned < timestamp_created
                 OR timestamp_outfordelivery < greatest(timestamp_created, timestamp_boxassigned)
                 OR timestamp_delivery_complete
                    < greatest(timestamp_created, timestamp_boxassigned, timestamp_outfordelivery)
                 THEN 'out_of_order'
            WHEN count(*) OVER (PARTITION BY shipping_item_id) > 1 THEN 'repeated_parcel'
       END AS reason
FROM shipping_shippingitemtimetable t
LEFT JOIN shipping_shippingitem p ON p.id = t.shipping_item_id
QUALIFY reason IS NOT NULL
