WITH records AS (SELECT DISTINCT *, $level(level) = 'warning' AS is_warning FROM log_records)
SELECT
    run_id,
    ends.session_id,
    seen_at,
    count(record_id) AS records,
    count(*) FILTER (is_warning) AS warnings,
    count(*) FILTER ($is_error(level)) AS errors,
    last(record_id ORDER BY ts, record_id) FILTER (is_warning) AS last_warning_id,
    last(message ORDER BY ts, record_id) FILTER (is_warning) AS last_warning_message
FROM (SELECT DISTINCT * FROM run_ends WHERE exception_text IS NOT NULL) AS ends
LEFT JOIN records
    ON records.session_id = ends.session_id AND ts BETWEEN seen_at - INTERVAL 5 MINUTES AND seen_at
GROUP BY run_id, ends.session_id, seen_at
