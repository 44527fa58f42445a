-- uses: latest_events as payloads, parsed, shredded, silver_payments as payments
-- uses: gold_payment_method_daily as mart
SELECT * FROM mart
