-- uses: latest_events as payloads, parsed, shredded
SELECT driver_id, name, license_number, rating, vehicle_id, event_ts AS effective_at,
       source_file, run_id, event_id, bronze_ingested_at
FROM shredded
WHERE event_type = 'new_driver'
