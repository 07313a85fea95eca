WITH records AS (
    SELECT DISTINCT record_id, dimensions, ($object(message))->'custom_dimensions' AS custom
    FROM log_records
),
attributes AS (SELECT record_id, unnest(map_entries(dimensions), recursive := true) FROM records),
in_body AS (SELECT record_id, unnest($members(custom), recursive := true) FROM records)
SELECT
    record_id,
    key AS dimension_key,
    'attribute' AS origin,
    value AS text_value,
    NULL::DOUBLE AS number_value
FROM attributes
UNION ALL
SELECT
    record_id, key, 'body', if($kind(value) = 'number', NULL, value->>'$'), $double(value::VARCHAR)
FROM in_body ANTI JOIN attributes USING (record_id, key)
