WITH weekly AS (
    SELECT date_trunc('week', completed_at)::DATE AS week_start, service_id, driver_id,
           count(*) AS trips, round(sum(coalesce(fare, 0)::DECIMAL(38, 8)), 2)::DOUBLE AS revenue
    FROM rides
    WHERE completed_at IS NOT NULL AND service_id IS NOT NULL AND driver_id IS NOT NULL
    GROUP BY ALL
)
SELECT week_start, service_id,
       row_number() OVER (
           PARTITION BY week_start, service_id ORDER BY revenue DESC, trips DESC, driver_id
       )::INT AS driver_rank,
       driver_id, trips, revenue
FROM weekly
QUALIFY driver_rank <= 10
