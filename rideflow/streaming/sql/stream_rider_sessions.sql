-- uses: landed_times as payloads, parsed
WITH timed AS (
    SELECT rider_id, event_type, time['event_ts'] AS instant,
           lag(instant) OVER (PARTITION BY rider_id ORDER BY instant) AS previous
    FROM parsed
    WHERE instant IS NOT NULL AND NOT regexp_full_match(rider_id, '[\s\v\x85\pZ]*')
), numbered AS (
    SELECT *, count(*) FILTER (instant > previous + INTERVAL 30 MINUTES)
                  OVER (PARTITION BY rider_id ORDER BY instant) AS session
    FROM timed
)
SELECT rider_id, min(instant) AS session_start, max(instant) AS session_end, count(*) AS row_count,
       count(*) FILTER (event_type = 'ride_requested') AS request_count,
       count(*) FILTER (event_type = 'payment_completed') AS payment_count
FROM numbered
GROUP BY rider_id, session
