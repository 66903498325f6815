-- uses: evening_deliveries, weekday_capacity_grid
SELECT area, date_trunc('week', date)::DATE AS week_start, count(*) AS rounds,
       count(*) FILTER (carried > max_shipping) AS over_rounds,
       count(*) FILTER (carried < max_shipping) AS under_rounds,
       coalesce(sum(carried - max_shipping) FILTER (carried > max_shipping), 0)::BIGINT
           AS excess_parcels,
       coalesce(sum(max_shipping - carried) FILTER (carried < max_shipping), 0)::BIGINT
           AS spare_parcels,
       sum(carried) / sum(max_shipping) AS utilisation
FROM (
    SELECT date, day, area, user_id, count(DISTINCT parcel_id) AS carried
    FROM evening_deliveries
    WHERE in_service_hours AND user_id <> 464
    GROUP BY ALL
)
JOIN weekday_capacity_grid USING (area, day)
WHERE max_shipping <> 0
GROUP BY ALL
