SELECT ride_id, ride_at, rider.name AS rider_name, driver.name AS driver_name,
       driver.rating AS driver_rating, driver.vehicle_id, vehicle_type, license_plate,
       service.name AS service_name, service_type, fare
FROM (SELECT *, coalesce(requested_at, started_at, completed_at) AS ride_at FROM rides) ride
LEFT JOIN LATERAL (
    FROM riders r WHERE r.rider_id = ride.rider_id AND r.effective_at <= ride_at
    ORDER BY r.effective_at DESC, r.event_id DESC LIMIT 1) rider ON true
LEFT JOIN LATERAL (
    FROM drivers d WHERE d.driver_id = ride.driver_id AND d.effective_at <= ride_at
    ORDER BY d.effective_at DESC, d.event_id DESC LIMIT 1) driver ON true
LEFT JOIN LATERAL (
    FROM vehicles v WHERE v.vehicle_id = driver.vehicle_id AND v.effective_at <= ride_at
    ORDER BY v.effective_at DESC, v.event_id DESC LIMIT 1) vehicle ON true
LEFT JOIN LATERAL (
    FROM services s WHERE s.service_id = ride.service_id AND s.effective_at <= ride_at
    ORDER BY s.effective_at DESC, s.event_id DESC LIMIT 1) service ON true
