WITH records AS (
    SELECT DISTINCT record_id, ts, exported_at, $hour(ts) AS hour_start FROM log_records
)
SELECT
    hour_start,
    count(*) FILTER (exported_at <= hour_start + INTERVAL 70 MINUTES) AS on_time_records,
    count(*) FILTER (exported_at > hour_start + INTERVAL 70 MINUTES) AS late_records,
    max(epoch_us(exported_at) - epoch_us(ts)) / 1000000 AS max_lag_seconds
FROM records
GROUP BY hour_start
