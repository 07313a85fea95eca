WITH samples AS (
    SELECT
        *,
        hour(make_timestamp(epoch_us(event_time))) AS hour_of_day,
        $day(event_time) < '2025-03-10' AS trains
    FROM $usable_samples(counter_samples)
),
levels AS (
    SELECT
        counter_name,
        hour_of_day,
        favg(counter_value) AS expected_value,
        stddev_samp(counter_value) AS spread
    FROM samples
    WHERE trains
    GROUP BY ALL
    HAVING count(*) >= 10
)
SELECT
    sample_id,
    computer,
    counter_name,
    counter_value,
    expected_value,
    spread,
    abs(counter_value - expected_value) > 3 * spread AS is_anomaly
FROM samples LEFT JOIN levels USING (counter_name, hour_of_day)
WHERE NOT trains
