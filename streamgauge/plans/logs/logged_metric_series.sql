WITH records AS (
    SELECT DISTINCT record_id, ts, ($object(message))->'custom_dimensions' AS custom
    FROM log_records
),
members AS (
    SELECT
        record_id,
        ts,
        if($kind(custom->'query_id') = 'string', custom->>'query_id', NULL) AS query_id,
        unnest($members(custom), recursive := true)
    FROM records
),
points AS (SELECT *, $double(value::VARCHAR) AS number FROM members WHERE number IS NOT NULL)
SELECT
    query_id,
    key AS metric_name,
    $hour(ts) AS hour_start,
    count(*) AS points,
    min(number) AS min_value,
    max(number) AS max_value,
    avg(number) AS mean_value,
    last(number ORDER BY ts, record_id) AS last_value
FROM points
GROUP BY query_id, metric_name, hour_start
