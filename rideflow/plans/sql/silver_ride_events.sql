-- uses: latest_events as payloads, parsed, shredded
SELECT ride_id, event_type,
       CASE event_type WHEN 'ride_requested' THEN 'requested' WHEN 'ride_started' THEN 'started'
                       WHEN 'trip_completed' THEN 'completed' END AS ride_status,
       event_ts, rider_id, driver_id, service_id, COLUMNS('^(pickup|dropoff)_'),
       started_at, completed_at, distance_km, fare, event_date,
       source_file, run_id, event_id, bronze_ingested_at
FROM shredded
WHERE ride_status IS NOT NULL
