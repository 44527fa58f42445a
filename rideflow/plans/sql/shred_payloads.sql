-- uses: latest_events as payloads, parsed, shredded
SELECT * EXCLUDE (source_file, run_id, bronze_ingested_at) FROM shredded
