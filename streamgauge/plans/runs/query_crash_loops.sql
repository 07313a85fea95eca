WITH runs AS (
    SELECT
        starts.*,
        seen_at,
        exception_text,
        error_class,
        exception_text IS NOT NULL
            AND lag(exception_text) OVER attempts IS NOT NULL
            AND ts <= lag(seen_at) OVER attempts + INTERVAL 10 MINUTES AS continues
    FROM (SELECT DISTINCT * FROM run_starts) AS starts
    LEFT JOIN (SELECT DISTINCT * FROM run_ends) USING (run_id)
    WINDOW attempts AS (PARTITION BY starts.query_id ORDER BY ts, run_id)
),
numbered AS (
    SELECT
        *, count(*) FILTER (NOT continues) OVER (PARTITION BY query_id ORDER BY ts, run_id) AS loop
    FROM runs
)
SELECT
    first(run_id ORDER BY ts, run_id) AS first_run_id,
    query_id,
    min(ts) AS started_at,
    last(seen_at ORDER BY ts, run_id) AS ended_at,
    count(*) AS runs,
    count(*) FILTER ($end_status(exception_text) = 'schema_change') AS schema_changes,
    last(error_class ORDER BY ts, run_id) AS last_error_class
FROM numbered
GROUP BY query_id, loop
HAVING count(*) >= 3
