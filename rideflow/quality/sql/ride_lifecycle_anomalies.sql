WITH tests AS (
    SELECT ride_id, coalesce(requested_at, started_at, completed_at)::DATE AS business_date,
           driver_id, fare,
           requested_at IS NULL AS no_request,
           completed_at IS NOT NULL AND started_at IS NULL AS no_start,
           started_at < requested_at AS start_before_request,
           completed_at < started_at AS end_before_start,
           completed_at IS NOT NULL AND fare IS NULL AS no_fare,
           fare IS NOT NULL AND completed_at IS NULL AS fare_without_completion
    FROM rides
)
SELECT ride_id, anomaly, business_date, driver_id, fare
FROM tests UNPIVOT (holds FOR anomaly IN (
    no_request, no_start, start_before_request, end_before_start, no_fare, fare_without_completion))
WHERE holds
