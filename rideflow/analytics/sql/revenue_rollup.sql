WITH service AS (
    SELECT service_id, first(service_type ORDER BY effective_at DESC NULLS LAST, event_id DESC)
               AS service_type
    FROM services
    GROUP BY service_id
), completed AS (
    SELECT *, date_trunc('month', completed_at)::DATE AS month_start
    FROM rides LEFT JOIN service USING (service_id)
    WHERE completed_at IS NOT NULL
)
SELECT (3 - grouping(month_start) - grouping(service_type) - grouping(service_id))::INT
           AS rollup_level,
       month_start, service_type, service_id,
       count(*) AS trips, count(DISTINCT rider_id) AS rider_count, sum(coalesce(fare, 0)) AS revenue
FROM completed
GROUP BY ROLLUP (month_start, service_type, service_id)
HAVING trips > 0
