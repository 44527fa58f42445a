-- uses: defaulted_payloads as payloads, parsed, event_types, verdicts
SELECT connection_id, date_trunc('hour', received_at) AS window_start,
       count(*) AS messages,
       count(*) - count(object) AS invalid_json,
       count(*) FILTER (NOT list_has_all(json_keys(object)[3:], ['event_id', 'event_ts']))
           AS defaulted,
       count(object) FILTER (error_reason != '') AS schema_errors,
       (invalid_json + schema_errors) / messages AS reject_rate
FROM verdicts
GROUP BY connection_id, window_start
