SELECT run_id,
       count(DISTINCT source_file) AS files,
       count(*) FILTER (is_accepted) AS rows_accepted,
       count(DISTINCT letter) AS rows_rejected,
       count(*) FILTER (NOT is_accepted) - rows_rejected AS letters_repeated,
       rows_rejected / (rows_accepted + rows_rejected) AS reject_share,
       min(written_at) AS first_written_at,
       max(written_at) AS last_written_at
FROM (
    SELECT run_id, source_file, ingested_at AS written_at, true AS is_accepted, NULL AS letter
    FROM bronze_events
    UNION ALL
    SELECT run_id, source_file, failed_at, false, [source_file, event_id, raw_payload]
    FROM dead_letters
)
GROUP BY run_id
