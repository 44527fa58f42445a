-- uses: numbered_copies as payloads, parsed, shredded, rides_by_load_date
WITH load_dates AS (
    SELECT list(DISTINCT ingested_at::DATE ORDER BY ingested_at::DATE) AS dates FROM bronze_events
), sides AS (
    SELECT * EXCLUDE (load_date), 'after' AS side FROM rides_by_load_date
    UNION ALL
    SELECT * EXCLUDE (load_date) REPLACE (load_no + 1 AS load_no), 'before' FROM rides_by_load_date
), changed AS (
    SELECT * EXCLUDE (side), min(side) AS side FROM sides GROUP BY ALL HAVING count(*) = 1
)
SELECT dates[load_no] AS load_date, ride_id,
       CASE WHEN count(*) OVER (PARTITION BY load_no, ride_id) = 2 THEN 'update_' || side
            WHEN side = 'after' THEN 'insert'
            ELSE 'delete' END AS change_type,
       changed.* EXCLUDE (load_no, ride_id, side)
FROM changed JOIN load_dates ON load_no <= len(dates)
WHERE ride_id IS NOT NULL
