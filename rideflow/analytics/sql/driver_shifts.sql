-- uses: trips
WITH reach AS (
    SELECT *, max(completed_at) OVER (
        PARTITION BY driver_id ORDER BY started_at, ride_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier_end
    FROM trips
    WHERE driver_id IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (started_at > earlier_end + INTERVAL 60 MINUTES)
                  OVER (PARTITION BY driver_id ORDER BY started_at, ride_id) AS shift
    FROM reach
)
SELECT driver_id, min(started_at) AS shift_start, max(completed_at) AS shift_end,
       count(*) AS trips,
       count(*) FILTER (started_at < earlier_end) AS overlapping_trips,
       sum(epoch_us(greatest(completed_at, earlier_end))
           - epoch_us(greatest(started_at, earlier_end)))
           / 1e6 AS busy_seconds,
       sum(coalesce(fare, 0)) AS revenue
FROM numbered
GROUP BY driver_id, shift
