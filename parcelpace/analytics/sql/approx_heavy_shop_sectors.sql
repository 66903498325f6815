SELECT shop_id, designated_sector_id AS sector_id, count(*) AS estimated_parcels,
       (sum(count(*)) OVER ())::BIGINT AS total_parcels
FROM shipping_shippingitem p
JOIN order_order o ON o.id = p.order_id
WHERE shop_id IS NOT NULL AND designated_sector_id IS NOT NULL
GROUP BY shop_id, designated_sector_id
QUALIFY estimated_parcels * 500 >= total_parcels
