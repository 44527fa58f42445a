-- uses: latest_events as payloads, parsed, shredded, folded_rides
WITH priced AS (
    SELECT coalesce(requested_at, started_at, completed_at)::DATE AS business_date,
           completed_at IS NOT NULL AS is_completed,
           coalesce(fare, 0) AS reported,
           coalesce((
               SELECT max(e.fare) FROM shredded e
               WHERE e.ride_id IS NOT DISTINCT FROM r.ride_id
                 AND e.event_type = 'trip_completed' AND r.completed_at IS NOT NULL), 0) AS charged
    FROM folded_rides r
)
SELECT business_date,
       sum(reported) AS reported_revenue,
       sum(charged) AS charged_revenue,
       sum(if(is_completed, 0, reported)) AS quoted_on_unfinished,
       sum(if(is_completed, reported - charged, 0)) AS quoted_above_charge,
       count(*) FILTER (reported != charged) AS rides_affected
FROM priced
GROUP BY business_date
