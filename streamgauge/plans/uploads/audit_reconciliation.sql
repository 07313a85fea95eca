WITH claims AS (
    SELECT
        upload_id,
        row_no,
        j->>'JobId' AS query_id,
        $any_time(j->>'TimeGenerated') AS reported_at,
        $bigint(j->>'TotalInputRowsCount') AS reported_rows
    FROM $upload_elements(metric_uploads)
    WHERE stream_name = 'Custom-ApacheSparkLogs_CL' AND query_id IS NOT NULL
)
SELECT DISTINCT ON (upload_id, row_no)
    claims.*,
    run_id,
    batch_id,
    num_input_rows AS recorded_rows,
    CASE
        WHEN reported_at IS NULL OR reported_rows IS NULL THEN 'unreadable'
        WHEN run_id IS NULL THEN 'no_batch'
        WHEN reported_rows = num_input_rows THEN 'agrees'
        ELSE 'differs'
    END AS status
FROM claims
LEFT JOIN query_progress AS batches ON batches.query_id = claims.query_id AND ts = reported_at
ORDER BY batch_id DESC, run_id DESC
