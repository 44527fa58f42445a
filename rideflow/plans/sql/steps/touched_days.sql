-- The stored and the merged day of every ride that bronze has events for.
SELECT coalesce(requested_at, started_at, completed_at)::DATE AS day
FROM (SELECT * FROM rides UNION ALL BY NAME SELECT * FROM merged_rides)
WHERE ride_id IN (SELECT ride_id FROM folded_rides)
