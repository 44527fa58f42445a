WITH judged AS (
    SELECT event_date, strlen(raw_payload) AS bytes,
           ingested_at >= max(ingested_at) OVER () - INTERVAL 168 HOURS OR row_number() OVER (
               PARTITION BY event_id
               ORDER BY event_ts DESC NULLS LAST, ingested_at DESC, source_file DESC,
                        raw_payload DESC, run_id DESC, event_type DESC, event_date DESC
           ) = 1 AS stays
    FROM bronze_events
)
SELECT event_date,
       count(*) FILTER (stays) AS rows_kept,
       count(*) FILTER (NOT stays) AS rows_archived,
       sum(if(stays, bytes, 0))::BIGINT AS kept_bytes,
       sum(if(stays, 0, bytes))::BIGINT AS archived_bytes
FROM judged
GROUP BY event_date
