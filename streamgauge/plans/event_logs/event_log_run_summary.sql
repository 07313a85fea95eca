WITH events AS (SELECT *, $iso_time(j->>'timestamp') AS ts FROM $first_events(event_log_lines)),
starts AS (SELECT run_id, j->>'name' AS query_name, ts FROM events WHERE kind = 'started'),
ends AS (
    SELECT
        run_id,
        if((j->>'exception') IS NULL, 'finished', 'failed') AS status,
        j->>'errorClassOnException' AS error_class
    FROM events
    WHERE kind = 'terminated'
),
totals AS (
    SELECT
        run_id,
        count(*) AS batches,
        sum($bigint(j->>'numInputRows'))::BIGINT AS input_rows,
        max(epoch_us(ts) + 1000 * $bigint(j->>'batchDuration')) AS last_end
    FROM events
    WHERE kind = 'progress'
    GROUP BY run_id
)
SELECT
    run_id,
    query_name,
    ts AS started_at,
    coalesce(status, 'open') AS status,
    error_class,
    coalesce(batches, 0) AS batches,
    coalesce(input_rows, 0) AS input_rows,
    floor((last_end - epoch_us(ts)) * 0.001)::BIGINT AS duration_ms
FROM starts FULL JOIN ends USING (run_id) FULL JOIN totals USING (run_id)
