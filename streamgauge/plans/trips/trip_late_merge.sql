WITH versions AS (
    SELECT
        line_id,
        $bigint(j->>'vendor_id') AS vendor_id,
        pickup AS tpep_pickup_datetime,
        dropoff AS tpep_dropoff_datetime,
        $bigint(j->>'pickup_zone') AS pickup_zone,
        $bigint(j->>'dropoff_zone') AS dropoff_zone,
        $day(pickup) AS pickup_date,
        $double(j->>'total_amount') AS total_amount,
        landed_at
    FROM $checked_lines(trip_lines)
    WHERE pickup IS NOT NULL AND dropoff IS NOT NULL
)
SELECT * EXCLUDE (landed_at), min(landed_at) OVER trip AS first_landed_at
FROM versions
WINDOW trip AS (
    PARTITION BY vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime, pickup_zone, dropoff_zone
)
QUALIFY row_number() OVER (trip ORDER BY landed_at DESC, line_id DESC) = 1
