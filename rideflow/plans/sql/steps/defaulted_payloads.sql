-- Each feed message with defaults put in front, where its own keys override them.
-- A default id is 'default ' and the message_id here, in place of a random one.
SELECT *, regexp_replace(
    raw_message,
    '^([ \t\r\n]*\{)',
    '\1"event_id":"default ' || message_id || '","event_ts":"'
        || strftime(received_at, '%Y-%m-%dT%H:%M:%S.%f+00:00') || '"'
        || if(regexp_matches(raw_message, '^\s*\{\s*\}'), '', ',')
) AS raw_payload
FROM feed_messages
