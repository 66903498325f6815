-- uses: completions, order_requests
SELECT parcel_id, completed AS completed_local, shop_id, delivery_date,
       (completed::DATE - delivery_date)::INT AS days_late
FROM completions c
JOIN order_requests o ON o.id = c.order_id
WHERE days_late > 0
