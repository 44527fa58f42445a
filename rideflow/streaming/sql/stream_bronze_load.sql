-- uses: landed_payloads as payloads, parsed, event_types, verdicts
SELECT source_file, row_no, text['event_id'] AS event_id, type_name AS event_type,
       time['event_ts'] AS event_ts, try_cast(left(text['event_ts'], 10) AS DATE) AS event_date
FROM verdicts
WHERE error_reason = ''
