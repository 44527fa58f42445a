-- uses: landed_payloads as payloads, parsed, event_types, verdicts, landed_files, file_contents
SELECT source_file,
       if(in_bronze + valid + invalid = 0, 'failed', 'processed') AS status,
       in_bronze > 0 AS skipped,
       if(skipped, 0, valid) AS rows_valid,
       if(skipped, 0, invalid) AS rows_invalid
FROM file_contents
WHERE list_contains(folders, 'pending')
