WITH errors AS (
    SELECT DISTINCT record_id, session_id, ts, exception_type
    FROM log_records
    WHERE session_id IS NOT NULL AND $is_error(level)
),
paused AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY session_id ORDER BY ts) + INTERVAL 2 MINUTES AS opens
    FROM errors
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY session_id ORDER BY ts) AS incident
    FROM paused
)
SELECT
    session_id,
    min(ts) AS started_at,
    max(ts) AS ended_at,
    count(*) AS errors,
    first(record_id ORDER BY ts, record_id) AS first_record_id,
    first(exception_type ORDER BY ts, record_id) AS first_exception_type
FROM numbered
GROUP BY session_id, incident
