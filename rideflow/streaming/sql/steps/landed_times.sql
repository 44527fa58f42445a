-- Each landed row with a payload that holds only its flat event_ts.
SELECT rider_id, event_type, json_object('event_ts', event_ts)::TEXT AS raw_payload
FROM landing_rows
