-- Each row of payloads with its top-level fields as maps of texts, numbers and times.
-- The parts of a location are entered under keys such as 'pickup/latitude'.
WITH checked AS (
    SELECT *, coalesce(
        json_valid(raw_payload) AND NOT regexp_matches(
            regexp_replace(raw_payload, '"(?:[^"\\]|\\.)*"', '""', 'g'), ',\s*[}\]]|(?i)nan|inf'),
        false) AS is_json
    FROM payloads
), objects AS (
    SELECT *, if(is_json AND regexp_matches(raw_payload, '^\s*\{'), raw_payload, NULL) AS object
    FROM checked
), members AS (
    SELECT *,
           list_reverse(json_keys(object)) AS keys,
           list_reverse(json_extract_string(object, '$.*')) AS texts
    FROM objects
), last_members AS (
    SELECT *, [(key, texts[list_position(keys, key)]) FOR key IN list_distinct(keys)] AS entries
    FROM members
), places AS (
    SELECT *, [
        {'name': name, 'text': texts[list_position(keys, name)]} FOR name IN ['pickup', 'dropoff']
    ] AS places
    FROM last_members
), all_entries AS (
    SELECT * REPLACE (entries || flatten([
        [
            (place.name || '/' || part, json_extract_string(place.text, '$.' || part))
            FOR part IN ['latitude', 'longitude', 'address']
        ]
        FOR place IN list_filter(places, lambda place: json_valid(place.text))
    ]) AS entries)
    FROM places
), matched AS (
    SELECT *, [
        {
            'key': entry[1],
            'number': try_cast(regexp_extract(
                entry[2],
                '^[\s\v\x85\pZ]*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)[\s\v\x85\pZ]*$',
                1) AS DOUBLE),
            'iso': regexp_extract(
                entry[2],
                '^(\d{4}-\d\d-\d\d)(?:[T ]([01]\d|2[0-3])(?::([0-5]\d)(?::([0-5]\d)'
                || '(?:\.(\d{1,9}))?)?)?(?:Z|([+-])([01]\d|2[0-3]):?([0-5]\d))?)?$',
                ['day', 'h', 'm', 's', 'fraction', 'sign', 'zone_h', 'zone_m'])
        }
        FOR entry IN entries
    ] AS readings
    FROM all_entries
)
SELECT * EXCLUDE (keys, texts, entries, places, readings),
       map_from_entries(entries) AS text,
       map_from_entries([(r.key, if(isfinite(r.number), r.number, NULL)) FOR r IN readings])
           AS number,
       map_from_entries([
           (r.key, try_cast(r.iso.day AS DATE)::TIMESTAMPTZ + to_microseconds(
               ('0' || r.iso.h)::BIGINT * 3600000000
               + ('0' || r.iso.m)::BIGINT * 60000000
               + ('0' || r.iso.s)::BIGINT * 1000000
               + rpad(r.iso.fraction, 6, '0')::BIGINT
               - if(r.iso.sign = '-', -60000000, 60000000)
                 * (('0' || r.iso.zone_h)::BIGINT * 60 + ('0' || r.iso.zone_m)::BIGINT)))
           FOR r IN readings
       ]) AS time
FROM matched
