-- uses: order_requests
SELECT shop_id, state, delivery_date, count(*) AS orders
FROM order_requests
GROUP BY ALL
