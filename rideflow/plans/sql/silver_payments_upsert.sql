-- uses: latest_events as payloads, parsed, shredded, silver_payments as incoming
SELECT * EXCLUDE (is_stored),
       CASE WHEN is_stored THEN 'kept'
            WHEN count(*) OVER (PARTITION BY event_id) = 1 THEN 'inserted'
            ELSE 'updated' END AS change_kind
FROM (
    SELECT *, true AS is_stored FROM payments
    UNION ALL BY NAME
    SELECT *, false AS is_stored FROM incoming
)
QUALIFY row_number() OVER (
    PARTITION BY event_id
    ORDER BY event_ts DESC NULLS LAST, bronze_ingested_at DESC, is_stored DESC) = 1
