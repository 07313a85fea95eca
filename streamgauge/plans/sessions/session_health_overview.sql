WITH logged AS (
    SELECT
        session_id,
        count(DISTINCT record_id) AS log_count,
        count(DISTINCT record_id) FILTER ($is_error(level)) AS error_count,
        max(ts) FILTER ($is_error(level)) AS last_error_at
    FROM log_records
    WHERE session_id IS NOT NULL
    GROUP BY session_id
),
started AS (SELECT session_id, count(DISTINCT run_id) AS runs_started FROM run_starts GROUP BY ALL),
ended AS (
    SELECT
        session_id,
        count(DISTINCT run_id) FILTER ($end_status(exception_text) = 'failed') AS runs_failed
    FROM run_ends
    GROUP BY session_id
),
processed AS (
    SELECT session_id, sum(num_input_rows)::BIGINT AS input_rows
    FROM (SELECT DISTINCT * FROM query_progress)
    GROUP BY session_id
),
sent AS (SELECT session_id, count(DISTINCT upload_id) AS uploads FROM metric_uploads GROUP BY ALL)
SELECT
    session_id,
    user_name,
    notebook_name,
    coalesce(log_count, 0) AS log_count,
    coalesce(error_count, 0) AS error_count,
    last_error_at,
    coalesce(runs_started, 0) AS runs_started,
    coalesce(runs_failed, 0) AS runs_failed,
    coalesce(input_rows, 0) AS input_rows,
    coalesce(uploads, 0) AS uploads
FROM app_sessions
FULL JOIN logged USING (session_id)
FULL JOIN started USING (session_id)
FULL JOIN ended USING (session_id)
FULL JOIN processed USING (session_id)
FULL JOIN sent USING (session_id)
