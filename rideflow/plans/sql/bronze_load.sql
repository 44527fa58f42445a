-- uses: landed_payloads as payloads, parsed, event_types, verdicts
SELECT text['event_id'] AS event_id, type_name AS event_type, time['event_ts'] AS event_ts,
       source_file, try_cast(left(text['event_ts'], 10) AS DATE) AS event_date
FROM verdicts
WHERE error_reason = '' AND source_file NOT IN (SELECT source_file FROM bronze_events)
