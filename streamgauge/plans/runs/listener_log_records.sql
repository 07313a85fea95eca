SELECT
    run_id,
    'started' AS kind,
    NULL::BIGINT AS batch_id,
    ts,
    query_id,
    query_name,
    coalesce(query_name, 'None') || ' [' || query_id || '] started' AS message
FROM run_starts
UNION
SELECT
    run_id, 'progress', batch_id, ts, query_id, query_name,
    coalesce(observed_metrics['metric']['cnt'], 'None') || ' rows were processed'
FROM query_progress
WHERE observed_metrics['metric'] IS NOT NULL
UNION
SELECT
    run_id, 'terminated', NULL, seen_at, run_ends.query_id, query_name,
    coalesce(query_name, 'None') || ' [' || run_ends.query_id || '] terminated'
FROM run_ends LEFT JOIN (SELECT DISTINCT * FROM run_starts) USING (run_id)
