-- The rides that bronze gives once the valid rows of pending files are in it.
WITH latest AS (
    SELECT if(is_new, text['event_id'], event_id) AS id,
           if(is_new, text['event_type'], event_type) AS kind,
           if(is_new, time['event_ts'], event_ts) AS instant,
           text, number, time
    FROM verdicts
    WHERE NOT is_new OR error_reason = ''
    QUALIFY row_number() OVER (
        PARTITION BY id
        ORDER BY instant DESC NULLS LAST, is_new DESC, ingested_at DESC, source_file DESC,
                 raw_payload DESC, run_id DESC, kind DESC) = 1
)
SELECT min(instant) FILTER (kind = 'ride_requested') AS requested_at,
       min(coalesce(time['started_at'], instant)) FILTER (kind = 'ride_started') AS started_at,
       min(coalesce(time['completed_at'], instant)) FILTER (kind = 'trip_completed')
           AS completed_at,
       max(number['distance_km']) AS distance_km,
       max(number['fare']) AS fare
FROM latest
WHERE kind IN ('ride_requested', 'ride_started', 'trip_completed')
GROUP BY text['ride_id']
