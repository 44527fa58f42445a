SELECT event_id, c.service_id, event_ts, new_fare / nullif(old_fare, 0) AS fare_ratio,
       count(*) FILTER (requested_at < event_ts) AS requests_before,
       count(*) FILTER (requested_at >= event_ts) AS requests_after,
       avg(fare) FILTER (requested_at < event_ts AND completed_at IS NOT NULL)
           AS average_fare_before,
       avg(fare) FILTER (requested_at >= event_ts AND completed_at IS NOT NULL)
           AS average_fare_after
FROM fare_changes c
LEFT JOIN rides r ON r.service_id = c.service_id
   
    AND requested_at >= event_ts - INTERVAL 168 HOURS
    AND requested_at < event_ts + INTERVAL 168 HOURS
WHERE event_ts IS NOT NULL
GROUP BY ALL
