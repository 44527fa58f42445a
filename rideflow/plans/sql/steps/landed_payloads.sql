-- Each landed row with its payload, rebuilt from the flat columns where it has none.
SELECT source_file, row_no, event_id, event_type, event_ts,
       coalesce(
           raw_payload,
           json_merge_patch(
               '{}', to_json(landing_rows), '{"source_file": null, "row_no": null}')::TEXT
       ) AS raw_payload
FROM landing_rows
