WITH driver AS (
    SELECT *, count(*) OVER (PARTITION BY driver_id) AS registrations
    FROM drivers
    QUALIFY row_number() OVER (
        PARTITION BY driver_id ORDER BY effective_at DESC NULLS LAST, event_id DESC) = 1
), vehicle AS (
    SELECT * FROM vehicles
    QUALIFY row_number() OVER (
        PARTITION BY vehicle_id ORDER BY effective_at DESC NULLS LAST, event_id DESC) = 1
)
SELECT driver_id, name, rating, vehicle_id, registrations, vehicle_type, license_plate,
       count(*) OVER (PARTITION BY vehicle_id) AS drivers_on_vehicle,
       (SELECT count(completed_at) FROM rides r WHERE r.driver_id = driver.driver_id)
           AS trips_completed,
       (SELECT max(completed_at) FROM rides r WHERE r.driver_id = driver.driver_id)
           AS last_completed_at
FROM driver LEFT JOIN vehicle USING (vehicle_id)
