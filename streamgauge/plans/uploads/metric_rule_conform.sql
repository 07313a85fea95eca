WITH elements AS (FROM $upload_elements(metric_uploads)),
members AS (SELECT upload_id, row_no, unnest($members(j), recursive := true) FROM elements),
cells AS (
    SELECT upload_id, row_no, column_name, stream_name, column_type, value->>'$' AS sent
    FROM elements
    JOIN rule_columns USING (stream_name)
    LEFT JOIN (SELECT * RENAME (key AS column_name) FROM members)
        USING (upload_id, row_no, column_name)
    WHERE declared_at <= sent_at
),
typed AS (
    SELECT
        *,
        if(column_type = 'timestamp', $any_time(sent), NULL) AS timestamp_value,
        if(column_type = 'bigint', $bigint(sent), NULL) AS bigint_value,
        if(column_type = 'double', $double(sent), NULL) AS double_value,
        if(column_type IN ('timestamp', 'bigint', 'double'), NULL, sent) AS string_value
    FROM cells
)
SELECT
    upload_id,
    row_no,
    column_name,
    stream_name,
    CASE
        WHEN sent IS NULL THEN 'missing'
        WHEN timestamp_value IS NULL AND bigint_value IS NULL
            AND double_value IS NULL AND string_value IS NULL THEN 'invalid'
        ELSE 'ok'
    END AS outcome,
    timestamp_value,
    bigint_value,
    double_value,
    string_value
FROM typed
