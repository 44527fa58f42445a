-- uses: latest_events
SELECT * FROM latest_events
JOIN (SELECT event_id, count(*) AS copies FROM bronze_events GROUP BY event_id) USING (event_id)
