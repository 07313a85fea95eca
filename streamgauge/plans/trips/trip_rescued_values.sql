WITH lines AS (SELECT line_id, $object(body) AS j FROM trip_lines),
members AS (SELECT line_id, unnest($members(j), recursive := true) FROM lines)
SELECT
    line_id,
    key AS field_name,
    CASE
        WHEN key IN ('vendor_id', 'passenger_count', 'pickup_zone', 'dropoff_zone')
            THEN if($bigint(value->>'$') IS NULL, 'type_conflict', NULL)
        WHEN key IN ('trip_distance', 'fare_amount', 'tip_amount', 'total_amount')
            THEN if($double(value->>'$') IS NULL, 'type_conflict', NULL)
        WHEN key NOT IN ('tpep_pickup_datetime', 'tpep_dropoff_datetime', 'payment_type')
            THEN 'unknown_field'
    END AS reason,
    $kind(value) AS json_kind,
    value::VARCHAR AS raw_value
FROM members
WHERE json_kind IS NOT NULL AND reason IS NOT NULL
