-- Rides with a known pickup and dropoff, and the zones of both.
SELECT *,
       floor(100 * pickup_latitude)::BIGINT || ':' || floor(100 * pickup_longitude)::BIGINT
           AS pickup_zone,
       floor(100 * dropoff_latitude)::BIGINT || ':' || floor(100 * dropoff_longitude)::BIGINT
           AS dropoff_zone
FROM rides
WHERE pickup_latitude BETWEEN -90 AND 90 AND pickup_longitude BETWEEN -180 AND 180
  AND dropoff_latitude BETWEEN -90 AND 90 AND dropoff_longitude BETWEEN -180 AND 180
