SELECT
    if($is_error(level), 'exceptions', 'traces') AS destination,
    $hour(ts) AS hour_start,
    count(DISTINCT record_id) AS records,
    count(DISTINCT record_id) AS distinct_records,
    min(record_id) AS first_record_id,
    max(record_id) AS last_record_id
FROM log_records
WHERE $level(level) IS DISTINCT FROM 'debug'
GROUP BY destination, hour_start
