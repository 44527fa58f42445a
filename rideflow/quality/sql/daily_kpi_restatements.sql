-- uses: latest_events as payloads, parsed, shredded, folded_rides, merged_rides
WITH states AS (
    SELECT ride_id, side,
           coalesce(requested_at, started_at, completed_at)::DATE AS business_date,
           (completed_at IS NOT NULL)::INT AS completed, coalesce(fare, 0) AS fare
    FROM (SELECT *, -1 AS side FROM rides UNION ALL BY NAME SELECT *, 1 AS side FROM merged_rides)
), changed AS (
    SELECT * FROM states
    QUALIFY count(*) OVER (PARTITION BY ride_id, business_date, completed, fare) = 1
)
SELECT business_date,
       count(DISTINCT ride_id) AS rides_restated,
       sum(side)::BIGINT AS rides_change,
       sum(side * completed)::BIGINT AS completed_change,
       sum(side * fare) AS revenue_change
FROM changed
WHERE EXISTS (
    FROM states s WHERE s.side = -1 AND s.business_date IS NOT DISTINCT FROM changed.business_date)
GROUP BY business_date
