WITH searches AS (
    SELECT search_no, regexp_extract_all(lower(text), '[\p{L}\p{Nd}]+') AS wanted
    FROM (
        VALUES
            (1, 'StorageTimeoutError wait_for_end'),
            (2, 'slow /lake/trips'),
            (3, 'größe ÜBERSCHRITTEN')
    ) AS saved (search_no, text)
),
records AS (
    SELECT DISTINCT
        record_id,
        if($is_error(level), 'exceptions', 'traces') AS destination,
        session_id,
        ts,
        message,
        regexp_extract_all(
            concat_ws(' ', message, exception_type, exception_message, stack), '[\p{L}\p{Nd}]+'
        ) AS terms
    FROM log_records
    WHERE $level(level) IS DISTINCT FROM 'debug'
)
SELECT
    search_no,
    record_id,
    row_number() OVER (PARTITION BY search_no ORDER BY ts DESC, record_id DESC) AS hit_no,
    destination,
    session_id,
    ts,
    message
FROM records JOIN searches ON list_has_all(list_transform(terms, lambda term: lower(term)), wanted)
