-- uses: landed_payloads as payloads, parsed, event_types, verdicts
SELECT if(error_reason = '', table_name, 'schema_errors') AS destination,
       if(error_reason = '', type_name, NULL) AS event_type,
       count(*) AS row_count,
       nullif(count(DISTINCT text['event_id']) FILTER (error_reason = ''), 0) AS event_count,
       count(DISTINCT source_file) AS file_count
FROM verdicts
GROUP BY 1, 2
