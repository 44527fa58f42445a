-- Each landed batch file with its verdict counts and the rows that bronze has of it.
SELECT source_file, folders,
       (SELECT count(*) FROM verdicts v WHERE v.source_file = f.source_file AND error_reason = '')
           AS valid,
       (SELECT count(*) FROM verdicts v WHERE v.source_file = f.source_file AND error_reason != '')
           AS invalid,
       (SELECT count(*) FROM bronze_events b WHERE b.source_file = f.source_file) AS in_bronze
FROM landed_files f
WHERE ends_with(source_file, '.parquet')
