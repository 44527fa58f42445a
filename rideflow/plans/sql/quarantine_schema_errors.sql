-- uses: landed_payloads as payloads, parsed, event_types, verdicts
SELECT source_file, row_no, event_id, event_type, event_ts, error_reason
FROM verdicts
WHERE error_reason != ''
