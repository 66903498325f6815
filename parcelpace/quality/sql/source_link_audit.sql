-- A referring table without rows is missing here, whereas the query reports it with zeros.
-- uses: dispatch_lists
WITH links (table_name, column_name, id, found) AS (
    SELECT 'shipping_shippingitem', 'order_id', order_id, order_id IN (SELECT id FROM order_order)
    FROM shipping_shippingitem
    UNION ALL
    SELECT 'shipping_shippingitem', 'shipping_container_id', shipping_container_id,
           shipping_container_id IN (SELECT id FROM shipping_container)
    FROM shipping_shippingitem
    UNION ALL
    SELECT 'shipping_shippingitem', 'designated_sector_id', designated_sector_id,
           designated_sector_id IN (SELECT id FROM location_sector)
    FROM shipping_shippingitem
    UNION ALL
    SELECT 'shipping_shippingitem', 'address_id', address_id,
           address_id IN (SELECT id FROM location_address)
    FROM shipping_shippingitem
    UNION ALL
    SELECT 'shipping_shippingitem', 'pickup_batch_id', pickup_batch_id,
           pickup_batch_id IN (SELECT id FROM route_pickupbatch)
    FROM shipping_shippingitem
    UNION ALL
    SELECT 'shipping_shippingitemtimetable', 'shipping_item_id', shipping_item_id,
           shipping_item_id IN (SELECT id FROM shipping_shippingitem)
    FROM shipping_shippingitemtimetable
    UNION ALL
    SELECT 'order_order', 'shop_id', shop_id, shop_id IN (SELECT id FROM shop_shop)
    FROM order_order
    UNION ALL
    SELECT 'dispatch_dispatch', 'schedule_id', schedule_id,
           schedule_id IN (SELECT id FROM dispatch_schedule)
    FROM dispatch_dispatch
    UNION ALL
    SELECT 'dispatch_dispatch', 'sector_list', sector_ids[1],
           sector_ids[1] IN (SELECT id FROM location_sector)
    FROM dispatch_lists
    UNION ALL
    SELECT 'dispatch_schedule', 'rider_id', rider_id, rider_id IN (SELECT id FROM auth_user)
    FROM dispatch_schedule
    UNION ALL
    SELECT 'shipping_container', 'user_id', user_id, user_id IN (SELECT id FROM auth_user)
    FROM shipping_container
    UNION ALL
    SELECT 'user_profile_rider', 'user_id', user_id, user_id IN (SELECT id FROM auth_user)
    FROM user_profile_rider
)
SELECT table_name, column_name, count(*) AS row_count, count(*) - count(id) AS null_rows,
       count(id) FILTER (NOT found) AS dangling_rows,
       count(DISTINCT id) FILTER (NOT found) AS dangling_ids
FROM links
GROUP BY ALL
