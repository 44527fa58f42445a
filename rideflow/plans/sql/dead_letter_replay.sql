-- uses: distinct_letters as payloads, parsed, event_types, verdicts
SELECT source_file, raw_payload, copies, first_failed_at, error_reason,
       CASE WHEN error_reason != '' THEN 'still_invalid'
            WHEN text['event_id'] IN (SELECT event_id FROM bronze_events) THEN 'already_loaded'
            ELSE 'replayed' END AS outcome,
       if(error_reason = '', text['event_id'], NULL) AS event_id
FROM verdicts
