-- uses: message_payloads as payloads, parsed
SELECT message_id, raw_message,
       if(is_json, 'websocket message must be a JSON object', 'invalid JSON') AS error,
       received_at AS failed_at, received_at::DATE AS failed_date
FROM parsed
WHERE object IS NULL
