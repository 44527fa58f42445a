-- uses: landed_payloads as payloads, parsed, event_types, verdicts, landed_files, file_contents
SELECT source_file,
       if(list_contains(folders, 'processing'), 'processing', 'failed') AS found_in,
       CASE WHEN list_contains(folders, 'processed') THEN 'cleared'
            WHEN in_bronze > 0 THEN 'skipped'
            WHEN valid + invalid = 0 THEN 'unreadable'
            ELSE 'loaded' END AS action,
       if(action = 'unreadable', 'failed', 'processed') AS status,
       if(action = 'loaded', valid, 0) AS rows_appended,
       if(action = 'loaded', invalid, 0) AS rows_quarantined,
       in_bronze + rows_appended AS bronze_rows
FROM file_contents
WHERE list_has_any(folders, ['processing', 'failed'])
