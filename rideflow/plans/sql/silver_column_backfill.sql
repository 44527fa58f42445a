-- uses: latest_events as payloads, parsed, event_types
SELECT table_name, event_id, source_file, true AS in_bronze,
       if(table_name = 'payments', text['transaction_id'], NULL) AS transaction_id,
       if(table_name = 'payments', time['paid_at'], NULL) AS paid_at,
       if(table_name = 'services', number['base_fare'], NULL) AS base_fare,
       if(table_name = 'services', number['per_km_rate'], NULL) AS per_km_rate,
       if(table_name = 'fare_changes', time['effective_from'], NULL) AS effective_from
FROM parsed JOIN event_types ON event_type = type_name
WHERE table_name IN ('payments', 'services', 'fare_changes')
UNION ALL BY NAME
SELECT *, false AS in_bronze
FROM (
    SELECT 'payments' AS table_name, event_id, source_file FROM payments
    UNION ALL SELECT 'services', event_id, source_file FROM services
    UNION ALL SELECT 'fare_changes', event_id, source_file FROM fare_changes
)
ANTI JOIN bronze_events USING (event_id)
