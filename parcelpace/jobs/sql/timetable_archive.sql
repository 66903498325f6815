SELECT * EXCLUDE (last_scan),
       CASE WHEN shipping_item_id IS NOT NULL
                 AND count(timestamp_delivery_complete) OVER parcel > 0 THEN
           CASE WHEN max(last_scan) OVER parcel < '2024-03-08 15:00' THEN DATE '2024-06-07'
                WHEN max(last_scan) OVER parcel < '2024-03-15 15:00' THEN DATE '2024-06-14' END
       END AS archived_on
FROM (
    SELECT *, greatest(timestamp_created, timestamp_boxassigned, timestamp_outfordelivery,
                       timestamp_delivery_complete, timestamp_delivery_incomplete) AS last_scan
    FROM shipping_shippingitemtimetable
)
WINDOW parcel AS (PARTITION BY shipping_item_id)
