SELECT
    run_id,
    num_input_rows AS TotalInputRowsCount,
    (sum(num_input_rows) OVER (PARTITION BY run_id))::BIGINT AS RunInputRowsCount,
    processed_rows_per_second AS ProcessedInputRowsPerSecond,
    sink.description AS InputSink,
    sources[1].description AS InputSources,
    ts AS TimeGenerated,
    'streaming_query' AS Application,
    'photon_predictive_io' AS RequiredClusterfeature,
    query_id AS JobId,
    query_name AS JobName,
    regexp_replace(user_name, '[^a-zA-Z0-9]', '_', 'g') || '_nytaxi' AS CurrentTableName
FROM (SELECT DISTINCT * FROM query_progress) LEFT JOIN app_sessions USING (session_id)
QUALIFY batch_id = max(batch_id) OVER (PARTITION BY run_id)
