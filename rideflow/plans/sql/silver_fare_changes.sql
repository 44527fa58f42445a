-- uses: latest_events as payloads, parsed, shredded
SELECT service_id, old_fare, new_fare, event_ts, event_date,
       source_file, run_id, event_id, bronze_ingested_at
FROM shredded
WHERE event_type = 'fare_changed'
