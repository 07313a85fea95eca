WITH RECURSIVE nodes AS (
    SELECT file_path, NULL::VARCHAR AS field_path, $object(body) AS value FROM trip_lines
    UNION ALL
    SELECT file_path, concat_ws('.', field_path, member.key), member.value
    FROM (SELECT file_path, field_path, unnest($members(value)) AS member FROM nodes)
),
files AS (SELECT file_path, min(landed_at) AS landed_at FROM trip_lines GROUP BY file_path),
origins AS (
    SELECT DISTINCT ON (field_path) field_path, file_path, landed_at
    FROM nodes JOIN files USING (file_path)
    WHERE field_path IS NOT NULL
    ORDER BY landed_at, file_path
)
SELECT
    field_path,
    (dense_rank() OVER arrival)::INTEGER AS schema_version,
    file_path,
    landed_at,
    (count(*) OVER arrival)::INTEGER AS fields_in_version
FROM origins
WINDOW arrival AS (ORDER BY landed_at, file_path)
