WITH fitted AS (
    SELECT *, regr_intercept(fare, distance_km) OVER service AS base_fare,
           regr_slope(fare, distance_km) OVER service AS per_km_rate
    FROM rides
    WHERE service_id IS NOT NULL AND completed_at IS NOT NULL AND fare > 0 AND distance_km > 0
    WINDOW service AS (PARTITION BY service_id)
)
SELECT service_id, count(*) AS trips, base_fare, per_km_rate,
       sqrt(avg((fare - base_fare - per_km_rate * distance_km) ^ 2)) AS rmse
FROM fitted
GROUP BY service_id, base_fare, per_km_rate
HAVING trips >= 10 AND count(DISTINCT distance_km) > 1
