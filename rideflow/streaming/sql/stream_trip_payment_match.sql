-- uses: all_copies as payloads, parsed
SELECT text['ride_id'] AS ride_id,
       min(event_ts) FILTER (event_type = 'trip_completed') AS completed_ts,
       first(event_id ORDER BY event_ts, event_id) FILTER (event_type = 'payment_completed')
           AS payment_event_id,
       min(event_ts) FILTER (event_type = 'payment_completed') AS paid_ts,
       CASE WHEN paid_ts IS NULL THEN 'unpaid'
            WHEN paid_ts > completed_ts + INTERVAL 60 MINUTES THEN 'late'
            ELSE 'on_time' END AS status
FROM parsed
WHERE event_ts IS NOT NULL AND ride_id IS NOT NULL
GROUP BY ride_id
HAVING completed_ts IS NOT NULL
