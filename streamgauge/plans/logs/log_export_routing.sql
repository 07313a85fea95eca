SELECT
    record_id,
    if($is_error(level), 'exceptions', 'traces') AS destination,
    $day(ts) AS log_date,
    ts,
    $level(level) AS level,
    message,
    dimensions['notebook_name'] AS notebook_name,
    coalesce(cardinality(dimensions), 0)::INTEGER AS dimension_count,
    if(destination = 'exceptions', exception_type, NULL) AS exception_type,
    if(destination = 'exceptions', exception_message, NULL) AS exception_message,
    if(destination = 'exceptions', stack, NULL) AS stack
FROM (SELECT DISTINCT * FROM log_records WHERE $level(level) IS DISTINCT FROM 'debug')
