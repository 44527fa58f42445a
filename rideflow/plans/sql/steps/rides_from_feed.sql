-- The rides in the valid feed messages, with ties going by message_id.
WITH latest AS (
    SELECT message_id, type_name, time['event_ts'] AS instant, text, number, time
    FROM verdicts
    WHERE error_reason = ''
    QUALIFY row_number() OVER (
        PARTITION BY text['event_id'] ORDER BY instant DESC, message_id DESC) = 1
)
SELECT any_value(text['service_id'] ORDER BY instant, message_id) AS service_id,
       min(coalesce(time['completed_at'], instant)) FILTER (type_name = 'trip_completed')
           AS completed_at,
       max(number['fare']) AS fare
FROM latest
WHERE type_name IN ('ride_requested', 'ride_started', 'trip_completed')
GROUP BY text['ride_id']
