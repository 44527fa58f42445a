SELECT completed_at::DATE AS business_date, service_id, count(*) AS trips_completed,
       sum(coalesce(fare, 0)) AS revenue, avg(fare) AS average_fare
FROM rides
WHERE completed_at IS NOT NULL
GROUP BY ALL
