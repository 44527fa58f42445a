-- The latest copy of each bronze event.
SELECT * FROM bronze_events
QUALIFY row_number() OVER (
    PARTITION BY event_id
    ORDER BY event_ts DESC NULLS LAST, ingested_at DESC, source_file DESC, raw_payload DESC,
             run_id DESC, event_type DESC, event_date DESC) = 1
