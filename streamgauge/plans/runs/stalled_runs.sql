WITH times AS (
    SELECT ts FROM run_starts
    UNION ALL SELECT ts FROM query_progress
    UNION ALL SELECT seen_at FROM run_ends
),
reported AS (
    SELECT run_id, max(ts) AS last_ts, max(batch_id) AS last_batch_id
    FROM query_progress
    GROUP BY run_id
),
runs AS (
    SELECT
        *,
        greatest(ts, last_ts) AS last_seen_at,
        epoch_us((SELECT max(ts) FROM times)) - epoch_us(last_seen_at) AS quiet_micros,
        ts < max(ts) OVER (PARTITION BY query_id) AS superseded
    FROM (SELECT DISTINCT * FROM run_starts) LEFT JOIN reported USING (run_id)
)
SELECT
    run_id,
    query_id,
    query_name,
    last_seen_at,
    last_batch_id,
    quiet_micros // 1000000 AS quiet_seconds,
    superseded
FROM runs ANTI JOIN run_ends USING (run_id)
WHERE quiet_micros > 1800000000
