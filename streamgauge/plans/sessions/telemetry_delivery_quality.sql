WITH sent AS (
    SELECT 'logs' AS feed, exported_at, ts, count(*) AS copies
    FROM log_records
    GROUP BY record_id, exported_at, ts
    UNION ALL
    SELECT 'progress', exported_at, ts, count(*)
    FROM query_progress
    GROUP BY run_id, batch_id, exported_at, ts
    UNION ALL
    SELECT
        'counters',
        exported_at,
        coalesce($iso_time(time_generated), $iso_time(sample_time)) AS event_time,
        count(*)
    FROM counter_samples
    GROUP BY sample_id, exported_at, event_time
)
SELECT
    feed,
    $day(exported_at) AS export_date,
    count(*) AS records,
    sum(copies - 1)::BIGINT AS repeated_rows,
    count(*) FILTER (delay IS NULL) AS undated_records,
    count(*) FILTER (delay > 600) AS late_records,
    avg(delay) AS mean_lag_seconds,
    max(delay) AS max_lag_seconds
FROM (SELECT *, (epoch_us(exported_at) - epoch_us(ts)) / 1000000 AS delay FROM sent)
GROUP BY ALL
