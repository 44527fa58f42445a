-- Each feed message as a payload, just as it was received.
SELECT *, raw_message AS raw_payload FROM feed_messages
