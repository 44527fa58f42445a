SELECT relation, missing_id, count(*) AS row_count, min(seen) AS first_seen
FROM (
    SELECT 'rides.rider_id', rider_id, bronze_ingested_at
    FROM rides ANTI JOIN riders USING (rider_id)
    UNION ALL
    SELECT 'rides.driver_id', driver_id, bronze_ingested_at
    FROM rides ANTI JOIN drivers USING (driver_id)
    UNION ALL
    SELECT 'rides.service_id', service_id, bronze_ingested_at
    FROM rides ANTI JOIN services USING (service_id)
    UNION ALL
    SELECT 'payments.ride_id', ride_id, bronze_ingested_at
    FROM payments ANTI JOIN rides USING (ride_id)
    UNION ALL
    SELECT 'payments.rider_id', rider_id, bronze_ingested_at
    FROM payments ANTI JOIN riders USING (rider_id)
    UNION ALL
    SELECT 'drivers.vehicle_id', vehicle_id, bronze_ingested_at
    FROM drivers ANTI JOIN vehicles USING (vehicle_id)
    UNION ALL
    SELECT 'fare_changes.service_id', service_id, bronze_ingested_at
    FROM fare_changes ANTI JOIN services USING (service_id)
) AS dangling (relation, missing_id, seen)
WHERE missing_id IS NOT NULL
GROUP BY ALL
