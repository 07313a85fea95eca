WITH RECURSIVE nodes AS (
    SELECT line_id, []::VARCHAR[] AS path, $object(body) AS value FROM trip_lines
    UNION ALL
    SELECT line_id, list_append(path, member.key), member.value
    FROM (SELECT line_id, path, unnest($members(value)) AS member FROM nodes)
),
paths AS (
    SELECT
        path,
        list_sort(list_distinct(list(CASE
            WHEN json_type(value) = 'NULL' OR value::VARCHAR = '""' THEN NULL
            WHEN $bigint(value::VARCHAR) IS NOT NULL THEN 'bigint'
            WHEN $kind(value) = 'number' THEN 'double'
            WHEN $kind(value) = 'object' THEN 'struct'
            ELSE $kind(value)
        END))) AS types,
        count(*) AS lines_present,
        count(*) FILTER (json_type(value) = 'NULL') AS lines_null
    FROM nodes
    WHERE len(path) > 0
    GROUP BY path
)
SELECT
    array_to_string(path, '.') AS field_path,
    CASE
        WHEN len(types) = 1 THEN types[1]
        WHEN types = ['bigint', 'double'] THEN 'double'
        ELSE 'string'
    END AS data_type,
    lines_present,
    lines_null
FROM paths AS child
WHERE NOT EXISTS (
    FROM paths AS parent
    WHERE len(parent.path) < len(child.path)
        AND parent.path = child.path[1:len(parent.path)]
        AND parent.types <> ['struct']
)
