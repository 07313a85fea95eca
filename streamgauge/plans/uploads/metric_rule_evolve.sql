WITH members AS (
    SELECT stream_name, sent_at, unnest($members(j), recursive := true)
    FROM $upload_elements(metric_uploads)
),
rules AS (
    SELECT stream_name, max(ordinal) AS last_ordinal, list(lower(column_name)) AS declared
    FROM rule_columns
    GROUP BY stream_name
)
SELECT stream_name, column_name, column_type, ordinal, false AS added FROM rule_columns
UNION ALL
SELECT
    stream_name,
    key,
    CASE count($kind(value))
        WHEN 0 THEN 'string'
        WHEN count($bigint(value::VARCHAR)) THEN 'bigint'
        WHEN count(*) FILTER ($kind(value) = 'number') THEN 'double'
        WHEN count($any_time(value->>'$')) THEN 'timestamp'
        ELSE 'string'
    END,
    (last_ordinal + row_number() OVER (PARTITION BY stream_name ORDER BY min(sent_at), key))::INT,
    true
FROM members JOIN rules USING (stream_name)
WHERE NOT list_contains(declared, lower(key))
GROUP BY stream_name, key, last_ordinal
