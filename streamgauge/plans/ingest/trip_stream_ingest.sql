WITH lines AS (SELECT line_id, file_path, $object(body) AS j FROM trip_lines)
SELECT
    line_id,
    file_path,
    j->>'tpep_pickup_datetime' AS tpep_pickup_datetime,
    j->>'tpep_dropoff_datetime' AS tpep_dropoff_datetime,
    $bigint(j->>'pickup_zone') AS pickup_zone,
    $double(j->>'total_amount') AS total_amount
FROM lines
WHERE j IS NOT NULL
