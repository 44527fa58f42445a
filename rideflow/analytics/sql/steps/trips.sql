-- Rides with a believable duration.
SELECT *, epoch_us(completed_at) - epoch_us(started_at) AS micros
FROM rides
WHERE micros BETWEEN 1 AND 6 * 3600e6
