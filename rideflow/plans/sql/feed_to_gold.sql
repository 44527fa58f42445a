-- uses: defaulted_payloads as payloads, parsed, event_types, verdicts, rides_from_feed as rides
-- uses: gold_service_revenue_daily as mart
SELECT * FROM mart
