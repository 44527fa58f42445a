-- uses: message_payloads as payloads, parsed
SELECT message_id,
       NOT map_contains(text, 'event_id') AS id_defaulted,
       text['event_type'] AS event_type,
       if(map_contains(text, 'event_ts'), text['event_ts'],
          strftime(received_at, '%Y-%m-%dT%H:%M:%S.%f+00:00')) AS event_ts,
       number['rating'] AS rating, number['distance_km'] AS distance_km, number['fare'] AS fare,
       number['amount'] AS amount, number['old_fare'] AS old_fare, number['new_fare'] AS new_fare
FROM parsed
WHERE object IS NOT NULL
