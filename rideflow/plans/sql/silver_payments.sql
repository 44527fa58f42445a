-- uses: latest_events as payloads, parsed, shredded
SELECT payment_id, ride_id, rider_id, amount, payment_method, event_ts, event_date,
       source_file, run_id, event_id, bronze_ingested_at
FROM shredded
WHERE event_type = 'payment_completed'
