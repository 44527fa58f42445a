-- Each parsed event as a wide typed row with its lineage.
SELECT event_id, event_type, event_ts, event_date,
       text['vehicle_id'] AS vehicle_id, text['type'] AS vehicle_type, text['model'] AS model,
       text['license_plate'] AS license_plate, text['service_id'] AS service_id,
       text['name'] AS name, text['service_type'] AS service_type, text['driver_id'] AS driver_id,
       text['license_number'] AS license_number, number['rating'] AS rating,
       text['rider_id'] AS rider_id, text['email'] AS email, text['phone'] AS phone,
       text['ride_id'] AS ride_id,
       number['pickup/latitude'] AS pickup_latitude,
       number['pickup/longitude'] AS pickup_longitude,
       text['pickup/address'] AS pickup_address,
       number['dropoff/latitude'] AS dropoff_latitude,
       number['dropoff/longitude'] AS dropoff_longitude,
       text['dropoff/address'] AS dropoff_address,
       time['started_at'] AS started_at, time['completed_at'] AS completed_at,
       number['distance_km'] AS distance_km, number['fare'] AS fare,
       text['payment_id'] AS payment_id, number['amount'] AS amount,
       text['payment_method'] AS payment_method,
       number['old_fare'] AS old_fare, number['new_fare'] AS new_fare,
       source_file, run_id, ingested_at AS bronze_ingested_at
FROM parsed
