-- uses: area_capacity
SELECT *,
       rtrim(rtrim(predicted_time_per_delivery::VARCHAR::DECIMAL(38, 8)::VARCHAR, '0'), '.')
           AS shown_time_per_delivery,
       round(available_delivery_time)::BIGINT::VARCHAR AS shown_available_time
FROM area_capacity
