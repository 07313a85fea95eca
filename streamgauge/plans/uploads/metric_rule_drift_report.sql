WITH members AS (
    SELECT stream_name, sent_at, unnest($members(j), recursive := true)
    FROM $upload_elements(metric_uploads)
),
fields AS (SELECT stream_name, sent_at, key AS column_name, value->>'$' AS sent FROM members)
SELECT
    stream_name,
    column_name AS field_name,
    CASE
        WHEN count(sent_at) = 0 THEN 'never_sent'
        WHEN count(column_type) = 0 THEN 'undeclared'
        ELSE 'matched'
    END AS status,
    count(sent_at) AS rows_sent,
    count(sent) FILTER (CASE column_type
        WHEN 'timestamp' THEN $any_time(sent) IS NULL
        WHEN 'bigint' THEN $bigint(sent) IS NULL
        WHEN 'double' THEN $double(sent) IS NULL
    END) AS invalid_values,
    min(sent_at) AS first_sent_at,
    max(sent_at) AS last_sent_at
FROM fields FULL JOIN rule_columns USING (stream_name, column_name)
GROUP BY stream_name, column_name
