-- uses: message_payloads as payloads, parsed, event_types
WITH members AS (
    SELECT message_id, received_at, text['event_type'] AS event_type,
           unnest(json_keys(object)) AS field_name,
           unnest(json_type(object, '$.*')) AS type,
           unnest(range(len(json_keys(object)))) AS place
    FROM parsed
), last_members AS (
    SELECT * FROM members QUALIFY place = max(place) OVER (PARTITION BY message_id, field_name)
)
SELECT event_type, field_name,
       CASE WHEN type = 'VARCHAR' THEN 'string'
            WHEN type IN ('BOOLEAN', 'NULL', 'OBJECT', 'ARRAY') THEN lower(type)
            ELSE 'number' END AS json_kind,
       count(*) AS message_count, min(received_at) AS first_seen, max(received_at) AS last_seen,
       list_contains(['event_id', 'event_type', 'event_ts'] || coalesce(required, []), field_name)
           AS in_schema
FROM last_members LEFT JOIN event_types ON event_type = type_name
GROUP BY ALL
