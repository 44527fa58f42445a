-- uses: latest_events as payloads, parsed, shredded
WITH mentions AS (
    SELECT ride_id, event_ts, event_id,
           unnest(['rider_id', 'driver_id', 'service_id']) AS field_name,
           unnest([rider_id, driver_id, service_id]) AS value
    FROM shredded
    WHERE event_type IN ('ride_requested', 'ride_started', 'trip_completed')
)
SELECT ride_id, field_name,
       first(value ORDER BY event_ts NULLS LAST, event_id) AS kept_value,
       last(value ORDER BY event_ts NULLS LAST, event_id) AS last_value,
       count(*) AS events
FROM mentions
WHERE ride_id IS NOT NULL AND value IS NOT NULL
GROUP BY ALL
HAVING count(DISTINCT value) > 1
