-- One row per ride from its shredded events.
SELECT ride_id,
       any_value(COLUMNS('^(rider_id|driver_id|service_id)$')
           ORDER BY event_ts NULLS LAST, event_id),
       min(event_ts) FILTER (event_type = 'ride_requested') AS requested_at,
       min(coalesce(started_at, event_ts)) FILTER (event_type = 'ride_started') AS started_at,
       min(coalesce(completed_at, event_ts)) FILTER (event_type = 'trip_completed') AS completed_at,
       any_value(COLUMNS('^(pickup|dropoff)_') ORDER BY event_ts NULLS LAST, event_id),
       max(COLUMNS('^(distance_km|fare|source_file|run_id|bronze_ingested_at)$'))
FROM shredded
WHERE event_type IN ('ride_requested', 'ride_started', 'trip_completed')
GROUP BY ride_id
