WITH changes AS (
    SELECT * FROM fare_changes
    WHERE event_ts IS NOT NULL
    QUALIFY event_id = max(event_id) OVER (PARTITION BY service_id, event_ts)
), periods AS (
    SELECT service_id, event_ts AS valid_from, lead(event_ts) OVER timeline AS valid_to,
           new_fare AS base_fare,
           coalesce(old_fare != lag(new_fare) OVER timeline, false) AS chain_broken
    FROM changes
    WINDOW timeline AS (PARTITION BY service_id ORDER BY event_ts)
)
SELECT p.*, count(ride_id) AS rides_requested, count(completed_at) AS rides_completed,
       coalesce(sum(fare) FILTER (completed_at IS NOT NULL), 0) AS revenue
FROM periods p
LEFT JOIN rides r ON r.service_id = p.service_id
    AND requested_at >= valid_from AND requested_at < coalesce(valid_to, 'infinity')
GROUP BY ALL
