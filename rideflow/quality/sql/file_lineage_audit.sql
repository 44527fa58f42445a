-- uses: landed_files
WITH stored AS (
    SELECT source_file,
           list_sort(list_intersect(folders, ['pending', 'processing', 'processed', 'failed']))
               AS states
    FROM landed_files
    WHERE ends_with(source_file, '.parquet') AND len(states) > 0
), files AS (
    SELECT source_file FROM stored
    UNION SELECT source_file FROM landing_rows
    UNION SELECT source_file FROM bronze_events
), counted AS (
    SELECT source_file, coalesce(array_to_string(states, ','), '') AS folders,
           (SELECT count(*) FROM landing_rows r WHERE r.source_file = f.source_file) AS landed_rows,
           (SELECT count(*) FROM bronze_events b WHERE b.source_file = f.source_file)
               AS bronze_rows,
           (SELECT count(DISTINCT run_id) FROM bronze_events b WHERE b.source_file = f.source_file)
               AS run_count
    FROM files f LEFT JOIN stored USING (source_file)
)
SELECT *, CASE WHEN run_count > 1 THEN 'loaded_twice'
               WHEN folders = '' THEN 'no_object'
               WHEN folders LIKE '%,%' THEN 'several_folders'
               WHEN (bronze_rows > 0) = (folders = 'processed') THEN 'ok'
               WHEN bronze_rows > 0 THEN 'loaded_not_processed'
               ELSE 'processed_not_loaded' END AS finding
FROM counted
