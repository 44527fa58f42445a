-- uses: latest_events as payloads, parsed, shredded, folded_rides
SELECT *, CASE WHEN completed_at IS NOT NULL THEN 'completed'
               WHEN started_at IS NOT NULL THEN 'started' ELSE 'requested' END AS ride_status
FROM folded_rides
