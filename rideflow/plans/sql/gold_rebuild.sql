-- uses: gold_daily_ride_kpis as days, gold_driver_performance_daily as per_driver
-- uses: gold_service_revenue_daily as per_service, gold_payment_method_daily as per_method
SELECT 'daily_ride_kpis' AS mart, business_date, NULL::TEXT AS group_key,
       total_rides_requested AS item_count, total_revenue AS amount
FROM days
UNION ALL
SELECT 'driver_performance_daily', business_date, driver_id, trips_completed, revenue
FROM per_driver
UNION ALL
SELECT 'service_revenue_daily', business_date, service_id, trips_completed, revenue
FROM per_service
UNION ALL
SELECT 'payment_method_daily', business_date, payment_method, payment_count, payment_amount
FROM per_method
