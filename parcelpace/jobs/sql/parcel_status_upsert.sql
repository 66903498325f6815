SELECT shipping_item_id,
       CASE WHEN timestamp_delivery_complete IS NOT NULL THEN 'delivered'
            WHEN timestamp_delivery_incomplete IS NOT NULL THEN 'failed'
            WHEN timestamp_outfordelivery IS NOT NULL THEN 'out'
            WHEN timestamp_boxassigned IS NOT NULL THEN 'boxed'
            ELSE 'created'
       END AS status,
       greatest(timestamp_created, timestamp_boxassigned, timestamp_outfordelivery,
                timestamp_delivery_complete, timestamp_delivery_incomplete) AS last_event,
       timestamp_outfordelivery AS departed_at, timestamp_delivery_complete AS completed_at
FROM shipping_shippingitemtimetable
WHERE shipping_item_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY shipping_item_id
    ORDER BY last_event DESC NULLS LAST, completed_at DESC NULLS LAST,
             timestamp_delivery_incomplete DESC NULLS LAST, departed_at DESC NULLS LAST,
             timestamp_boxassigned DESC NULLS LAST, timestamp_created DESC NULLS LAST
) = 1
