SELECT
    run_id,
    starts.query_id,
    (row_number() OVER attempts)::INTEGER AS attempt_no,
    ts AS started_at,
    lag(run_id) OVER attempts AS previous_run_id,
    CASE
        WHEN previous_run_id IS NULL THEN 'first_start'
        WHEN lag(seen_at) OVER attempts IS NULL THEN 'end_unknown'
        WHEN lag(exception_text) OVER attempts IS NULL THEN 'clean_stop'
        WHEN lag($end_status(exception_text)) OVER attempts = 'failed' THEN 'failure'
        ELSE 'schema_change'
    END AS cause,
    (epoch_us(ts) - epoch_us(lag(seen_at) OVER attempts)) / 1000000 AS downtime_seconds
FROM (SELECT DISTINCT * FROM run_starts) AS starts
LEFT JOIN (SELECT DISTINCT * FROM run_ends) USING (run_id)
WINDOW attempts AS (PARTITION BY starts.query_id ORDER BY ts, run_id)
