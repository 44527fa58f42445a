-- uses: numbered_copies as payloads, parsed, shredded, rides_by_load_date
SELECT load_date, coalesce(requested_at, started_at, completed_at)::DATE AS business_date,
       count(*) AS total_rides_requested,
       count(completed_at) AS total_rides_completed,
       sum(coalesce(fare, 0)) AS total_revenue,
       avg(fare) AS average_fare,
       avg(distance_km) AS average_distance_km,
       total_rides_completed / total_rides_requested AS completion_rate
FROM rides_by_load_date
GROUP BY load_date, business_date
