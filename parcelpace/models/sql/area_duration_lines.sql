-- uses: paced_rounds
SELECT area, count(*) AS rounds, overhead_seconds, seconds_per_parcel,
       sqrt(avg((deliveries_seconds - overhead_seconds - seconds_per_parcel * deliveries) ** 2))
           AS rmse
FROM paced_rounds
LEFT JOIN (
    SELECT area, regr_intercept(deliveries_seconds, deliveries) AS overhead_seconds,
           regr_slope(deliveries_seconds, deliveries) AS seconds_per_parcel
    FROM paced_rounds
    GROUP BY area
    HAVING count(*) >= 3 AND count(DISTINCT deliveries) > 1
) USING (area)
GROUP BY area, overhead_seconds, seconds_per_parcel
