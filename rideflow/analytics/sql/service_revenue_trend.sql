-- uses: gold_service_revenue_daily as daily
SELECT d.service_id, d.business_date, d.revenue,
       sum(e.revenue) FILTER (d.business_date - e.business_date < 7) AS revenue_7d,
       sum(e.revenue) AS revenue_to_date,
       sum(e.revenue) FILTER (d.business_date - e.business_date = 7) AS revenue_week_before
FROM daily d
JOIN daily e
    ON e.service_id IS NOT DISTINCT FROM d.service_id AND e.business_date <= d.business_date
GROUP BY ALL
