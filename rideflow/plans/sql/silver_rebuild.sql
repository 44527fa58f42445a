-- uses: latest_events as payloads, parsed, shredded, folded_rides, event_types
SELECT table_name, count(event_id) AS row_count,
       count(DISTINCT CASE table_name
           WHEN 'vehicles' THEN vehicle_id WHEN 'drivers' THEN driver_id
           WHEN 'riders' THEN rider_id WHEN 'ride_events' THEN ride_id
           WHEN 'payments' THEN payment_id ELSE service_id END) AS key_count,
       max(event_ts) AS latest_at,
       sum(CASE table_name
           WHEN 'drivers' THEN rating WHEN 'ride_events' THEN fare
           WHEN 'payments' THEN amount WHEN 'fare_changes' THEN new_fare END) AS value_sum
FROM event_types LEFT JOIN shredded ON event_type = type_name
GROUP BY table_name
UNION ALL
SELECT 'rides', count(*), count(DISTINCT ride_id), max(requested_at), sum(fare) FROM folded_rides
