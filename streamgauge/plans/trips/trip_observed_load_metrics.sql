WITH trips AS (
    SELECT $double(j->>'total_amount') AS amount, pickup IS NOT NULL AND dropoff IS NOT NULL AS kept
    FROM $checked_lines(trip_lines)
    WHERE j IS NOT NULL
)
SELECT
    'source' AS measured_at,
    count(*) AS cnt,
    avg(amount) AS avg_value,
    count(*) - count(amount) AS missing_values
FROM trips
UNION ALL
SELECT 'sink', count(*), avg(amount), count(*) - count(amount) FROM trips WHERE kept
