WITH cohorts AS (
    SELECT rider_id, date_trunc('week', min(effective_at))::DATE AS cohort_week,
           count(*) OVER (PARTITION BY cohort_week) AS cohort_size
    FROM riders
    GROUP BY rider_id
)
SELECT cohort_week, ((completed_at::DATE - cohort_week) // 7)::INT AS weeks_since, cohort_size,
       count(DISTINCT rider_id) AS active_riders, active_riders / cohort_size AS retention
FROM cohorts JOIN rides USING (rider_id)
WHERE completed_at::DATE >= cohort_week
GROUP BY cohort_week, weeks_since, cohort_size
