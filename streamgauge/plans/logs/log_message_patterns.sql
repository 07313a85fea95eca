WITH masked AS (
    SELECT DISTINCT
        record_id,
        session_id,
        ts,
        split_part(message, chr(10), 1)
            .regexp_replace('[[:xdigit:]]{8}(-[[:xdigit:]]{4}){3}-[[:xdigit:]]{12}', '<id>', 'g')
            .regexp_replace('[[:xdigit:]]{12,}', '<id>', 'g')
            .regexp_replace('[0-9]+(\.[0-9]+)?', '<n>', 'g')
            .regexp_replace('[ \t]+', ' ', 'g') AS padded
    FROM log_records
    WHERE message IS NOT NULL
)
SELECT
    trim(padded, ' ') AS pattern,
    count(*) AS records,
    count(DISTINCT session_id) AS sessions,
    min(ts) AS first_seen,
    max(ts) AS last_seen,
    min(record_id) AS example_record_id
FROM masked
GROUP BY pattern
