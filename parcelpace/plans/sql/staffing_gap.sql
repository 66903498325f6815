-- uses: area_capacity, scheduled_riders
SELECT c.area, deliveries, max_shipping,
       CASE WHEN max_shipping > 0 THEN ceil(deliveries / max_shipping)::BIGINT END
           AS drivers_needed,
       count(DISTINCT rider_id) AS drivers_scheduled,
       drivers_needed - drivers_scheduled AS driver_gap,
       CASE WHEN max_shipping > 0 THEN greatest(deliveries - drivers_scheduled * max_shipping, 0)
       END AS uncovered_parcels
FROM area_capacity c
LEFT JOIN scheduled_riders r
    ON r.area = replace(c.area, '_', '') AND r.dispatch_status <> 'REFUSED'
GROUP BY c.area, deliveries, max_shipping
