-- All rides folded afresh for every load date, numbered in order, from the copies known by then.
WITH load_dates AS (
    SELECT load_date, row_number() OVER (ORDER BY load_date) AS load_no
    FROM (SELECT DISTINCT ingested_at::DATE AS load_date FROM bronze_events)
), known AS (
    SELECT * FROM load_dates JOIN shredded ON bronze_ingested_at::DATE <= load_date
    QUALIFY run_id = max(run_id) OVER (PARTITION BY load_date, event_id)
)
SELECT load_date, load_no, ride_id,
       any_value(COLUMNS('^(rider_id|driver_id|service_id)$')
           ORDER BY event_ts NULLS LAST, event_id),
       min(event_ts) FILTER (event_type = 'ride_requested') AS requested_at,
       min(coalesce(started_at, event_ts)) FILTER (event_type = 'ride_started') AS started_at,
       min(coalesce(completed_at, event_ts)) FILTER (event_type = 'trip_completed') AS completed_at,
       any_value(COLUMNS('^(pickup|dropoff)_') ORDER BY event_ts NULLS LAST, event_id),
       max(COLUMNS('^(distance_km|fare)$'))
FROM known
WHERE event_type IN ('ride_requested', 'ride_started', 'trip_completed')
GROUP BY load_date, load_no, ride_id
