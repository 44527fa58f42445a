-- uses: landed_payloads as payloads, parsed, event_types, verdicts
SELECT type_name AS event_type, field_name,
       count(*) AS checked,
       count(*) FILTER (fault[field_name] = 'missing') AS missing,
       count(*) FILTER (regexp_matches(fault[field_name], 'numeric|ISO|latitude')) AS malformed,
       count(*) FILTER (regexp_matches(fault[field_name], 'negative|between')) AS out_of_range
FROM (
    SELECT type_name, fault, unnest(['event_id', 'event_ts'] || required) AS field_name
    FROM verdicts
    WHERE type_name IS NOT NULL
)
GROUP BY ALL
