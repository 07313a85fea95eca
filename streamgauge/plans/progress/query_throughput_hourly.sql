SELECT
    query_id,
    $hour(ts) AS hour_start,
    count(*) AS batches,
    count(*) FILTER (num_input_rows = 0) AS empty_batches,
    count(DISTINCT run_id) AS runs,
    sum(num_input_rows)::BIGINT AS input_rows,
    sum(batch_duration)::BIGINT AS busy_ms,
    1000 * input_rows::DOUBLE / nullif(busy_ms, 0) AS rows_per_busy_second,
    max(input_rows_per_second) FILTER (isfinite(input_rows_per_second)) AS peak_input_rate
FROM (SELECT DISTINCT * FROM query_progress)
GROUP BY query_id, hour_start
