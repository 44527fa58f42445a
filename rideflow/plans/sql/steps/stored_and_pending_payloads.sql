-- The bronze rows, and after them the rows of pending files that bronze lacks.
SELECT *, false AS is_new FROM bronze_events
UNION ALL BY NAME
SELECT source_file, raw_payload, true AS is_new
FROM landed_payloads JOIN landed_files USING (source_file)
WHERE list_contains(folders, 'pending') AND ends_with(source_file, '.parquet')
  AND source_file NOT IN (SELECT source_file FROM bronze_events)
