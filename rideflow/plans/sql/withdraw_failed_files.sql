-- uses: landed_files
WITH copies AS (
    SELECT *,
           source_file IN (
               SELECT source_file FROM landed_files
               WHERE list_contains(folders, 'failed') AND NOT list_contains(folders, 'processed')
           ) AS withdrawn,
           row_number() OVER (
               PARTITION BY event_id
               ORDER BY event_ts DESC NULLS LAST, ingested_at DESC, source_file DESC) AS age
    FROM bronze_events
)
SELECT event_id,
       count(*) FILTER (withdrawn) AS rows_removed,
       count(*) FILTER (NOT withdrawn) AS rows_left,
       CASE WHEN rows_left = 0 THEN 'gone' WHEN arg_min(withdrawn, age) THEN 'reverted'
            ELSE 'unchanged' END AS effect,
       first(source_file ORDER BY age) FILTER (NOT withdrawn) AS latest_source_file,
       first(event_ts ORDER BY age) FILTER (NOT withdrawn) AS latest_event_ts
FROM copies
GROUP BY event_id
HAVING rows_removed > 0
