WITH elements AS (FROM $upload_elements(metric_uploads)),
members AS (SELECT upload_id, row_no, unnest($members(j), recursive := true) FROM elements),
rules AS (
    SELECT *, min(declared_at) OVER (PARTITION BY stream_name) AS opened_at FROM rule_columns
),
cells AS (
    SELECT *, value->>'$' AS sent
    FROM rules
    LEFT JOIN elements USING (stream_name)
    LEFT JOIN (SELECT * RENAME (key AS column_name) FROM members)
        USING (upload_id, row_no, column_name)
),
checked AS (
    SELECT
        *,
        CASE column_type
            WHEN 'timestamp' THEN ($any_time(sent)) IS NOT NULL
            WHEN 'bigint' THEN ($bigint(sent)) IS NOT NULL
            WHEN 'double' THEN ($double(sent)) IS NOT NULL
            ELSE sent IS NOT NULL
        END AS converts
    FROM cells
)
SELECT
    stream_name,
    column_name,
    count(*) FILTER (sent_at >= opened_at) AS rows_before,
    count(upload_id) AS rows_after,
    count(*) FILTER (converts AND sent_at >= declared_at) AS filled_before,
    count(*) FILTER (converts) AS filled_after
FROM checked
GROUP BY stream_name, column_name
