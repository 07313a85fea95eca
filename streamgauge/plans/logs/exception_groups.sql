WITH errors AS (
    SELECT DISTINCT
        *,
        list_filter(
            string_split(stack, chr(10)),
            lambda line: regexp_full_match(line, ' *File ".*", line [0-9]+, in .*')
        )[-1] AS frame
    FROM log_records
    WHERE $is_error(level)
)
SELECT
    exception_type,
    regexp_extract(frame, 'File "(.*)", line [0-9]+, in (.*)', 1) AS frame_file,
    regexp_extract(frame, 'File "(.*)", line [0-9]+, in (.*)', 2) AS frame_function,
    count(*) AS records,
    count(DISTINCT session_id) AS sessions,
    min(ts) AS first_seen,
    max(ts) AS last_seen,
    last(exception_message ORDER BY ts, record_id) AS latest_message
FROM errors
GROUP BY exception_type, frame_file, frame_function
