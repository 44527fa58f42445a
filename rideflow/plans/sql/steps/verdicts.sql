-- Each parsed row with the fault of each of its fields, and the first rule it breaks.
WITH faults AS (
    SELECT *, map_from_entries([
        (f, CASE
            WHEN text[f] IS NULL OR regexp_full_match(text[f], '[\s\v\x85\pZ]*') THEN 'missing'
            WHEN f IN ('rating', 'distance_km', 'fare', 'amount', 'old_fare', 'new_fare') THEN CASE
                WHEN number[f] IS NULL THEN 'must be numeric'
                WHEN f = 'rating' AND number[f] NOT BETWEEN 0 AND 5 THEN 'must be between 0 and 5'
                WHEN number[f] < 0 THEN 'must be non-negative' END
            WHEN f IN ('event_ts', 'started_at', 'completed_at') AND time[f] IS NULL
                THEN 'must be an ISO timestamp'
            WHEN f IN ('pickup', 'dropoff') AND NOT coalesce(
                abs(number[f || '/latitude']) <= 90
                    AND abs(number[f || '/longitude']) <= 180, false)
                THEN 'must contain latitude and longitude' END)
        FOR f IN ['event_id', 'event_type', 'event_ts'] || coalesce(required, [])
    ]) AS fault
    FROM parsed LEFT JOIN event_types ON text['event_type'] = type_name
)
SELECT *, CASE
    WHEN coalesce(raw_payload, '') = '' THEN 'raw_payload is empty'
    WHEN NOT is_json THEN 'raw_payload is invalid JSON'
    WHEN object IS NULL THEN 'event must be a JSON object'
    ELSE coalesce(
        'missing required common field: '
            || [f FOR f IN ['event_id', 'event_type', 'event_ts'] IF fault[f] = 'missing'][1],
        if(type_name IS NULL, 'unsupported event_type: ' || text['event_type'], NULL),
        'event_ts ' || fault['event_ts'],
        'missing required field for ' || type_name || ': '
            || [f FOR f IN required IF fault[f] = 'missing'][1],
        [f || ' ' || fault[f] FOR f IN required IF fault[f] IS NOT NULL][1],
        '')
    END AS error_reason
FROM faults
