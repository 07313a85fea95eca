WITH totals AS (
    SELECT run_id, count(*) AS batches, sum(num_input_rows)::BIGINT AS input_rows
    FROM (SELECT DISTINCT * FROM query_progress)
    GROUP BY run_id
)
SELECT
    run_id,
    query_name,
    ts AS started_at,
    seen_at AS ended_at,
    if(seen_at IS NULL, 'open', $end_status(exception_text)) AS status,
    error_class,
    coalesce(batches, 0) AS batches,
    coalesce(input_rows, 0) AS input_rows,
    (epoch_us(seen_at) - epoch_us(ts)) / 1000000 AS total_time_taken
FROM (SELECT DISTINCT * FROM run_starts)
FULL JOIN (SELECT DISTINCT * FROM run_ends) USING (run_id)
FULL JOIN totals USING (run_id)
