SELECT event_id, payment_id, ride_id, amount,
       first(event_id) OVER charge AS original_event_id,
       (epoch_us(event_ts) - epoch_us(first(event_ts) OVER charge)) / 1e6 AS seconds_later,
       if(row_number() OVER payment > 1, 'resent', 'charged_again') AS kind
FROM payments
WHERE amount IS NOT NULL AND event_ts IS NOT NULL
WINDOW charge AS (PARTITION BY ride_id, rider_id, amount ORDER BY event_ts, event_id),
       payment AS (PARTITION BY ride_id, rider_id, amount, payment_id ORDER BY event_ts, event_id)
QUALIFY row_number() OVER charge > 1
