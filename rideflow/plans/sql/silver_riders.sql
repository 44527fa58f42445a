-- uses: latest_events as payloads, parsed, shredded
SELECT rider_id, name, email, phone, event_ts AS effective_at,
       source_file, run_id, event_id, bronze_ingested_at
FROM shredded
WHERE event_type = 'new_rider'
