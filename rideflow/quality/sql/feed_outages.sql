WITH marked AS (
    SELECT connection_id, received_at,
           received_at > lag(received_at) OVER arrivals + INTERVAL 15 MINUTES AS ends_silence
    FROM feed_messages
    WINDOW arrivals AS (PARTITION BY connection_id ORDER BY received_at)
), numbered AS (
    SELECT *, count(*) FILTER (ends_silence) OVER (PARTITION BY connection_id ORDER BY received_at)
                  AS stretch
    FROM marked
), stretches AS (
    SELECT connection_id, stretch,
           min(received_at) AS first_at, max(received_at) AS last_at, count(*) AS messages
    FROM numbered
    GROUP BY ALL
)
SELECT a.connection_id, a.last_at AS silent_from, coalesce(b.first_at, a.feed_end) AS silent_until,
       b.first_at IS NULL AS is_open,
       a.messages AS messages_before, coalesce(b.messages, 0) AS messages_after,
       (epoch_us(silent_until) - epoch_us(a.last_at)) / 1e6 AS silent_seconds
FROM (SELECT *, max(last_at) OVER () AS feed_end FROM stretches) a
LEFT JOIN stretches b ON b.connection_id = a.connection_id AND b.stretch = a.stretch + 1
WHERE silent_seconds > 900
