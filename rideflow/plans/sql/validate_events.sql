-- uses: landed_payloads as payloads, parsed, event_types, verdicts
SELECT source_file, row_no, error_reason = '' AS is_valid, error_reason,
       if(error_reason = '', table_name, NULL) AS target_table
FROM verdicts
