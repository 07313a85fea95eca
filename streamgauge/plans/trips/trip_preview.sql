WITH lines AS (SELECT line_id, $object(body) AS j FROM trip_lines)
SELECT
    line_id,
    $iso_time(j->>'tpep_pickup_datetime') AS tpep_pickup_datetime,
    $iso_time(j->>'tpep_dropoff_datetime') AS tpep_dropoff_datetime,
    $double(j->>'total_amount') AS total_amount,
    count(*) OVER () AS record_count
FROM lines
WHERE j IS NOT NULL
ORDER BY line_id
LIMIT 20
