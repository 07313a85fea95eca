WITH behind AS (
    SELECT *, batch_id - row_number() OVER (PARTITION BY run_id ORDER BY batch_id) AS episode
    FROM (SELECT DISTINCT * FROM query_progress)
    WHERE isfinite(input_rows_per_second)
        AND isfinite(processed_rows_per_second)
        AND input_rows_per_second > processed_rows_per_second
)
SELECT
    run_id,
    min(batch_id) AS first_batch_id,
    max(batch_id) AS last_batch_id,
    count(*) AS batches,
    arg_min(ts, batch_id) AS started_at,
    arg_max(ts + to_microseconds(1000 * batch_duration), batch_id) AS ended_at,
    sum(num_input_rows)::BIGINT AS input_rows,
    max(input_rows_per_second) AS peak_input_rate
FROM behind
GROUP BY run_id, episode
HAVING count(*) >= 3
