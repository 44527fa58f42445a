-- uses: latest_events as payloads, parsed, shredded, folded_rides, silver_rides, silver_ride_events
SELECT ride_id, rider_id, driver_id, service_id, requested_at, started_at, completed_at,
       distance_km, fare, ride_status, event_count
FROM silver_rides
JOIN (SELECT ride_id, count(*) AS event_count FROM silver_ride_events GROUP BY ALL) USING (ride_id)
