SELECT normal AS tracking_number, count(*) AS parcels,
       count(DISTINCT tracking_number) AS spellings, count(DISTINCT order_id) AS orders,
       min(id) AS first_parcel_id, max(id) AS last_parcel_id
FROM (
    SELECT *, translate(trim(tracking_number, ' '),
                        'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS normal
    FROM shipping_shippingitem
)
WHERE normal <> ''
GROUP BY normal
HAVING count(*) > 1
