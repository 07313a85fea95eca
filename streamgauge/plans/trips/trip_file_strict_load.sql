SELECT
    file_path,
    if(count(reason) = 0, 'loaded', 'refused') AS status,
    count(*) FILTER (NOT is_blank) AS line_count,
    count(reason) AS bad_lines,
    min(line_id) FILTER (reason IS NOT NULL) AS first_bad_line_id,
    if(bad_lines = 0, line_count, 0) AS rows_loaded
FROM $checked_lines(trip_lines)
GROUP BY file_path
