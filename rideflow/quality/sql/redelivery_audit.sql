WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY event_id ORDER BY event_ts DESC NULLS LAST) = 1 AS newest
    FROM bronze_events
), timed AS (
    SELECT *, min(ingested_at) FILTER (newest) OVER (PARTITION BY event_id) AS newest_since
    FROM ranked
)
SELECT event_id, count(*) AS copies,
       count(DISTINCT raw_payload) AS payloads, count(DISTINCT source_file) AS files,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at,
       CASE WHEN payloads = 1 THEN 'identical'
            WHEN count(DISTINCT raw_payload) FILTER (newest) > 1 THEN 'conflicting'
            ELSE 'corrected' END AS kind,
       count(*) FILTER (NOT newest AND ingested_at > newest_since) AS stale_copies
FROM timed
GROUP BY event_id
HAVING copies > 1
