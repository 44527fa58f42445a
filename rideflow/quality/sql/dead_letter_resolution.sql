-- uses: letters as payloads, parsed
WITH failures AS (
    SELECT [id FOR id IN [text['event_id'], event_id] IF regexp_matches(id, '[^\t-\r\x{85}\pZ]')][1]
               AS event_id,
           count(*) AS letters, max(failed_at) AS last_failed_at
    FROM parsed
    GROUP BY 1
), loads AS (
    SELECT event_id, max(ingested_at) AS last_loaded_at FROM bronze_events GROUP BY event_id
)
SELECT *, CASE WHEN event_id IS NULL THEN 'no_id'
               WHEN last_loaded_at IS NULL THEN 'lost'
               WHEN last_loaded_at >= last_failed_at THEN 'resent'
               ELSE 'older_copy' END AS resolution
FROM failures
LEFT JOIN loads USING (event_id)
