SELECT object_key, split_part(object_key, '/', -1) AS source_file,
       row_number() OVER queue AS queue_position, size_bytes,
       (sum(size_bytes) OVER queue - size_bytes)::BIGINT AS bytes_ahead
FROM landing_objects
WHERE starts_with(object_key, 'pending/') AND ends_with(object_key, '.parquet')
WINDOW queue AS (ORDER BY object_key)
