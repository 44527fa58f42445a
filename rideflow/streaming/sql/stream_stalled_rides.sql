-- uses: all_copies as payloads, parsed
WITH steps AS (
    SELECT text['ride_id'] AS ride_id, event_type, coalesce(event_ts, ingested_at) AS since,
           list_position(['ride_requested', 'ride_started', 'trip_completed'], event_type) AS step
    FROM parsed
    WHERE ride_id IS NOT NULL AND step IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ride_id ORDER BY step DESC, since) = 1
)
SELECT ride_id, ['requested', 'started'][step] AS stage, since,
       since + [INTERVAL 30 MINUTES, INTERVAL 6 HOURS][step] AS deadline
FROM steps
WHERE deadline < (SELECT max(ingested_at) FROM bronze_events)
