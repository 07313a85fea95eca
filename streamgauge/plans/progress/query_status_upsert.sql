SELECT
    query_id,
    query_name,
    run_id AS last_run_id,
    batch_id AS last_batch_id,
    ts AS last_ts,
    num_input_rows AS last_input_rows,
    min(ts) OVER same_query AS first_ts,
    count(*) OVER same_query AS batches,
    (sum(num_input_rows) OVER same_query)::BIGINT AS input_rows
FROM (SELECT DISTINCT * FROM query_progress)
WINDOW same_query AS (PARTITION BY query_id)
QUALIFY row_number() OVER (same_query ORDER BY ts DESC, batch_id DESC, run_id DESC) = 1
