WITH counted AS (
    SELECT * FROM payments
    QUALIFY row_number() OVER (
        PARTITION BY payment_id ORDER BY event_ts DESC NULLS LAST, event_id DESC) = 1
)
SELECT coalesce(r.ride_id, p.ride_id) AS ride_id, fare,
       count(payment_id) AS payment_count,
       sum(coalesce(amount, 0)) AS paid,
       CASE WHEN count(r.ride_id) = 0 THEN 'unknown_ride'
            WHEN completed_at IS NULL THEN 'not_completed'
            WHEN payment_count = 0 THEN 'unpaid'
            WHEN fare IS NULL THEN 'no_fare'
            WHEN abs(paid - fare) < 0.005 THEN 'settled'
            WHEN paid < fare THEN 'underpaid'
            ELSE 'overpaid' END AS status
FROM rides r FULL JOIN counted p ON r.ride_id = p.ride_id
WHERE completed_at IS NOT NULL OR payment_id IS NOT NULL
GROUP BY 1, fare, completed_at
