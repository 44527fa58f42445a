-- uses: latest_events as payloads, parsed, shredded, silver_drivers as incoming
WITH registrations AS (
    SELECT * FROM incoming
    UNION ALL BY NAME
    SELECT * FROM drivers WHERE event_id NOT IN (SELECT event_id FROM incoming)
), counted AS (
    SELECT *, (name, license_number, rating, vehicle_id) AS details
    FROM registrations
    WHERE driver_id IS NOT NULL AND effective_at IS NOT NULL
    QUALIFY event_id = max(event_id) OVER (PARTITION BY driver_id, effective_at)
), changes AS (
    SELECT * FROM counted
    QUALIFY details IS DISTINCT FROM lag(details)
        OVER (PARTITION BY driver_id ORDER BY effective_at)
)
SELECT driver_id, (row_number() OVER timeline)::INT AS version_no,
       name, license_number, rating, vehicle_id,
       effective_at AS valid_from,
       lead(effective_at) OVER timeline AS valid_to,
       lead(effective_at) OVER timeline IS NULL AS is_current
FROM changes
WINDOW timeline AS (PARTITION BY driver_id ORDER BY effective_at)
