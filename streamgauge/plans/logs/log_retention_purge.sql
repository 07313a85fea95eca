WITH stored AS (
    SELECT DISTINCT
        record_id,
        ts,
        if($is_error(level), 'exceptions', 'traces') AS destination,
        ts >= TIMESTAMPTZ '2025-03-17 06:00:00+00'
            - to_hours(24 * if(destination = 'traces', 7, 12)) AS kept
    FROM log_records
    WHERE $level(level) IS DISTINCT FROM 'debug'
)
SELECT
    destination,
    $day(ts) AS log_date,
    count(*) AS records_before,
    count(*) FILTER (NOT kept) AS records_removed,
    count(*) FILTER (kept) AS records_after,
    min(ts) FILTER (kept) AS oldest_kept_at
FROM stored
GROUP BY destination, log_date
