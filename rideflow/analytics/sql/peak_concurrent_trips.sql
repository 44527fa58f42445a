-- uses: trips
WITH hourly AS (
    SELECT service_id, started_at, completed_at,
           unnest(range(date_trunc('hour', started_at), completed_at, INTERVAL 1 HOUR))
               AS hour_start
    FROM trips
), instants AS (
    SELECT DISTINCT service_id, hour_start, greatest(started_at, hour_start) AS instant FROM hourly
)
SELECT i.service_id, i.hour_start, count(*) AS active_trips,
       count(*) FILTER (started_at <= instant AND instant < completed_at) AS peak_trips,
       instant AS peak_at
FROM instants i
JOIN hourly h ON h.service_id IS NOT DISTINCT FROM i.service_id AND h.hour_start = i.hour_start
GROUP BY i.service_id, i.hour_start, instant
QUALIFY row_number() OVER (
    PARTITION BY i.service_id, i.hour_start ORDER BY peak_trips DESC, instant) = 1
