-- The stored rides with those folded from bronze merged in.
SELECT ride_id,
       any_value(COLUMNS('^(rider_id|driver_id|service_id)$') ORDER BY side DESC),
       min(COLUMNS('^(requested|started|completed)_at$')),
       any_value(COLUMNS('^(pickup|dropoff)_') ORDER BY side DESC),
       max(COLUMNS('^(distance_km|fare|source_file|run_id|bronze_ingested_at)$')),
       if(count(*) = 2, 'both', min(side)) AS origin
FROM (
    SELECT *, 'stored' AS side FROM rides
    UNION ALL BY NAME
    SELECT *, 'incoming' AS side FROM folded_rides WHERE ride_id IS NOT NULL
)
GROUP BY ride_id
