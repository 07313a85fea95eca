WITH records AS (SELECT DISTINCT * FROM log_records),
marks AS (
    SELECT *, 'batch_read' AS step, false AS failed
    FROM records WHERE dimensions['taxidata_ingestion_status'] = 'success'
    UNION ALL
    SELECT *, 'batch_read', true FROM records WHERE dimensions['read_data_files_error'] = 'true'
    UNION ALL
    SELECT *, 'display', true FROM records WHERE dimensions['dataframe_display_error'] = 'true'
    UNION ALL
    SELECT *, 'stream', $is_error(level)
    FROM records WHERE dimensions['notebook_cell_execution'] IS NOT NULL
)
SELECT
    dimensions['notebook_name'] AS notebook_name,
    $day(ts) AS log_date,
    step,
    count(*) FILTER (NOT failed) AS successes,
    count(*) FILTER (failed) AS failures,
    failures / count(*) AS failure_rate,
    max(ts) FILTER (failed) AS last_failure_at
FROM marks
GROUP BY notebook_name, log_date, step
