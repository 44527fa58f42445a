-- uses: routes
WITH pairs AS (
    SELECT pickup_zone, dropoff_zone, count(*) AS trips, sum(coalesce(fare, 0)) AS revenue,
           avg(distance_km) AS average_distance_km
    FROM routes
    WHERE completed_at IS NOT NULL
    GROUP BY ALL
)
SELECT p.*, coalesce(back.trips, 0) AS return_trips,
       p.trips / sum(p.trips) OVER (PARTITION BY p.pickup_zone) AS origin_share
FROM pairs p
LEFT JOIN pairs back ON back.pickup_zone = p.dropoff_zone AND back.dropoff_zone = p.pickup_zone
