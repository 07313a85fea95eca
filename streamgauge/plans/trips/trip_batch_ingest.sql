WITH lines AS (SELECT $object(body) AS j FROM trip_lines)
SELECT
    $bigint(j->>'vendor_id') AS vendor_id,
    $iso_time(j->>'tpep_pickup_datetime') AS tpep_pickup_datetime,
    $iso_time(j->>'tpep_dropoff_datetime') AS tpep_dropoff_datetime,
    $bigint(j->>'passenger_count') AS passenger_count,
    $double(j->>'trip_distance') AS trip_distance,
    $bigint(j->>'pickup_zone') AS pickup_zone,
    $bigint(j->>'dropoff_zone') AS dropoff_zone,
    j->>'payment_type' AS payment_type,
    $double(j->>'fare_amount') AS fare_amount,
    $double(j->>'tip_amount') AS tip_amount,
    $double(j->>'total_amount') AS total_amount
FROM lines
WHERE j IS NOT NULL
