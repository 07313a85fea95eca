WITH named AS (
    SELECT run_id, batch_id, unnest($members(j->'observedMetrics'), recursive := true)
    FROM $first_events(event_log_lines)
    WHERE kind = 'progress' AND batch_id IS NOT NULL
),
metrics AS (
    SELECT
        run_id,
        batch_id,
        key AS metric_name,
        value AS plain,
        $kind(value->'schema') = 'string' AND $kind(value->'values') = 'string' AS is_packed,
        json_extract($object(value->>'schema'), '$.fields[*]') AS described,
        $array(value->>'values') AS packed
    FROM named
),
fields AS (
    SELECT run_id, batch_id, metric_name, 0 AS place, unnest($members(plain), recursive := true)
    FROM metrics
    WHERE is_packed IS NOT TRUE
    UNION ALL
    SELECT run_id, batch_id, metric_name, place, described[place]->>'name', packed[place]
    FROM (SELECT *, generate_subscripts(described, 1) AS place FROM metrics)
    WHERE is_packed AND packed IS NOT NULL
)
SELECT DISTINCT ON (run_id, batch_id, metric_name, key)
    run_id, batch_id, metric_name, key AS field_name, $double(value->>'$') AS field_value
FROM fields
WHERE key IS NOT NULL
ORDER BY place
