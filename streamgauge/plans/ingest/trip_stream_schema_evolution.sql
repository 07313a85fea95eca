WITH lines AS (SELECT line_id, $day(landed_at) AS landed_date, $object(body) AS j FROM trip_lines)
SELECT
    line_id,
    CASE
        WHEN landed_date < '2025-03-10' THEN 1
        WHEN landed_date < '2025-03-14' THEN 2
        ELSE 3
    END AS delivery,
    $double(j->>'total_amount') AS total_amount,
    $double(j->>'congestion_surcharge') AS congestion_surcharge,
    $double(j->>'airport_fee') AS airport_fee,
    j->>'$.meter.firmware' AS meter_firmware,
    $bigint(j->>'$.meter.signal') AS meter_signal
FROM lines
WHERE j IS NOT NULL
