-- uses: landed_payloads as payloads, parsed, event_types, verdicts
SELECT try_strptime(regexp_extract(source_file, '^events_(\d{8})', 1), '%Y%m%d')::DATE
           AS landed_date,
       error_reason,
       count(*) AS rejected_rows,
       count(DISTINCT source_file) AS files_affected,
       min(source_file) AS first_file,
       (sum(count(*)) OVER (PARTITION BY landed_date))::BIGINT AS landed_rows,
       rejected_rows / landed_rows AS reject_share
FROM verdicts
GROUP BY landed_date, error_reason
QUALIFY error_reason != ''
