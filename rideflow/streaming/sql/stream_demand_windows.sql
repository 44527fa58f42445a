-- uses: all_copies as payloads, parsed
WITH requests AS (
    SELECT DISTINCT event_id, event_ts, text['service_id'] AS service_id
    FROM parsed
    WHERE event_type = 'ride_requested' AND event_ts IS NOT NULL AND service_id IS NOT NULL
), windows AS (
    SELECT service_id,
           time_bucket(INTERVAL 15 MINUTES, event_ts) - to_minutes(unnest([0, 15, 30, 45]))
               AS window_start
    FROM requests
)
SELECT service_id, window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS requests
FROM windows
GROUP BY ALL
