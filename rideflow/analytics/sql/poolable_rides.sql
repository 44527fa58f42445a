-- uses: routes
WITH pairs AS (
    SELECT a.ride_id, b.ride_id AS partner,
           abs(epoch_us(a.requested_at) - epoch_us(b.requested_at)) / 1e6 AS gap,
           [
               2 * 6371 * asin(least(1, sqrt(
                   sin(radians(p[3] - p[1]) / 2) ^ 2
                   + cos(radians(p[1])) * cos(radians(p[3])) * sin(radians(p[4] - p[2]) / 2) ^ 2)))
               FOR p IN [
                   [a.pickup_latitude, a.pickup_longitude, b.pickup_latitude, b.pickup_longitude],
                   [a.dropoff_latitude, a.dropoff_longitude,
                   b.dropoff_latitude, b.dropoff_longitude]
               ]
           ] AS km
    FROM routes a
    JOIN routes b ON a.ride_id != b.ride_id AND b.requested_at
        BETWEEN a.requested_at - INTERVAL 300 SECONDS AND a.requested_at + INTERVAL 300 SECONDS
)
SELECT ride_id, count(*) AS partner_count,
       first(partner ORDER BY gap, partner) AS best_partner, min(gap) AS gap_seconds
FROM pairs
WHERE km[1] <= 0.5 AND km[2] <= 1
GROUP BY ride_id
