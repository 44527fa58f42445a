-- uses: latest_events as payloads, parsed, shredded, folded_rides, merged_rides, touched_days
WITH mart AS (
    SELECT coalesce(requested_at, started_at, completed_at)::DATE AS business_date,
           count(*) AS total_rides_requested,
           count(completed_at) AS total_rides_completed,
           sum(coalesce(fare, 0)) AS total_revenue,
           avg(fare) AS average_fare,
           avg(distance_km) AS average_distance_km,
           total_rides_completed / total_rides_requested AS completion_rate
    FROM merged_rides
    GROUP BY business_date
)
SELECT *, EXISTS (FROM touched_days WHERE day IS NOT DISTINCT FROM business_date) AS refreshed
FROM mart
