-- uses: landed_payloads, landed_files, stored_and_pending_payloads as payloads, parsed, event_types
-- uses: verdicts, rides_after_pending as rides, gold_daily_ride_kpis as mart
SELECT * FROM mart
