-- uses: latest_events as payloads, parsed, shredded, folded_rides as rides
-- uses: gold_driver_performance_daily as mart
SELECT * FROM mart
