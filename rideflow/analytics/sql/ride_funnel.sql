SELECT service_id, hour(requested_at)::INT AS request_hour,
       count(*) AS requested,
       count(started_at) AS started,
       count(completed_at) FILTER (started_at IS NOT NULL) AS completed,
       count(completed_at) FILTER (started_at IS NOT NULL AND is_paid) AS paid,
       quantile_cont(wait, 0.5) FILTER (wait >= 0) AS median_wait_seconds,
       quantile_cont(wait, 0.9) FILTER (wait >= 0) AS p90_wait_seconds
FROM (
    SELECT *, (epoch_us(started_at) - epoch_us(requested_at)) / 1e6 AS wait,
           ride_id IN (SELECT ride_id FROM payments) AS is_paid
    FROM rides
    WHERE requested_at IS NOT NULL
)
GROUP BY ALL
