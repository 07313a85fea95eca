SELECT
    query_name,
    $day(ts) AS batch_date,
    count(*) AS batches,
    list_sort(list(batch_duration))[(50 * batches + 99) // 100] AS p50_ms,
    list_sort(list(batch_duration))[(95 * batches + 99) // 100] AS p95_ms,
    list_sort(list(batch_duration))[(99 * batches + 99) // 100] AS p99_ms,
    max(batch_duration) AS max_ms,
    first(run_id ORDER BY batch_duration DESC, run_id, batch_id) AS slowest_run_id,
    first(batch_id ORDER BY batch_duration DESC, run_id, batch_id) AS slowest_batch_id
FROM (SELECT DISTINCT * FROM query_progress WHERE num_input_rows > 0)
GROUP BY query_name, batch_date
