SELECT source_file, raw_payload, count(*) AS copies, min(failed_at) AS first_failed_at
FROM dead_letters
GROUP BY ALL
