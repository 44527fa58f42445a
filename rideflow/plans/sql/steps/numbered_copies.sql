-- Every bronze row. Its run_id is replaced by its rank among its event's copies, the latest last.
SELECT * REPLACE (row_number() OVER (
    PARTITION BY event_id
    ORDER BY event_ts NULLS FIRST, ingested_at, source_file, raw_payload, run_id, event_type,
             event_date) AS run_id)
FROM bronze_events
