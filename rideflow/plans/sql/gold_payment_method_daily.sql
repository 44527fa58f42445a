SELECT event_ts::DATE AS business_date, payment_method, count(*) AS payment_count,
       sum(coalesce(amount, 0)) AS payment_amount
FROM payments
GROUP BY ALL
