-- Each event type with its silver table and required fields.
SELECT * FROM (VALUES
    ('new_vehicle', 'vehicles', ['vehicle_id', 'type', 'model', 'license_plate']),
    ('new_service', 'services', ['service_id', 'name', 'service_type']),
    ('new_driver', 'drivers', ['driver_id', 'name', 'license_number', 'rating', 'vehicle_id']),
    ('new_rider', 'riders', ['rider_id', 'name', 'email', 'phone']),
    ('ride_requested', 'ride_events',
        ['ride_id', 'rider_id', 'driver_id', 'service_id', 'pickup', 'dropoff']),
    ('ride_started', 'ride_events', ['ride_id', 'driver_id', 'started_at']),
    ('trip_completed', 'ride_events', ['ride_id', 'distance_km', 'fare', 'completed_at']),
    ('payment_completed', 'payments',
        ['payment_id', 'ride_id', 'rider_id', 'amount', 'payment_method']),
    ('fare_changed', 'fare_changes', ['service_id', 'old_fare', 'new_fare'])
) AS types (type_name, table_name, required)
