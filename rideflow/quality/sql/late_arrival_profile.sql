SELECT ingest_date, event_type, count(*) AS row_count,
       count(*) - count(event_ts) AS untimed_rows,
       count(*) FILTER (event_date < ingest_date) AS late_rows,
       count(DISTINCT event_date) FILTER (event_date < ingest_date) AS dates_reopened,
       quantile_cont(lag, 0.5) AS median_lag_seconds,
       quantile_cont(lag, 0.95) AS p95_lag_seconds,
       max(lag) AS max_lag_seconds
FROM (
    SELECT *, ingested_at::DATE AS ingest_date,
           (epoch_us(ingested_at) - epoch_us(event_ts)) / 1e6 AS lag
    FROM bronze_events
)
GROUP BY ALL
