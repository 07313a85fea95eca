SELECT DISTINCT
    run_id,
    batch_id,
    query_id,
    query_name,
    ts,
    $bigint(observed_metrics['metric']['cnt']) AS cnt,
    $double(observed_metrics['metric']['avg_value']) AS avg_value
FROM query_progress
WHERE observed_metrics['metric'] IS NOT NULL
