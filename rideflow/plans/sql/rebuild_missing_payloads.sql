-- uses: landed_payloads
SELECT source_file, row_no,
       coalesce(array_to_string(json_keys(p.raw_payload), ','), '') AS field_names,
       len(json_keys(p.raw_payload))::INT AS field_count
FROM landed_payloads p JOIN landing_rows r USING (source_file, row_no)
WHERE r.raw_payload IS NULL
