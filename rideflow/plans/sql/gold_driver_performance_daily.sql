SELECT completed_at::DATE AS business_date, driver_id, count(*) AS trips_completed,
       sum(coalesce(fare, 0)) AS revenue, avg(distance_km) AS average_distance_km
FROM rides
WHERE completed_at IS NOT NULL
GROUP BY ALL
