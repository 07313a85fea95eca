WITH timed AS (
    SELECT landed_at, pickup, (epoch_us(landed_at) - epoch_us(dropoff)) / 1000000 AS delay
    FROM $checked_lines(trip_lines)
    WHERE pickup IS NOT NULL AND dropoff IS NOT NULL
)
SELECT
    $day(landed_at) AS landed_date,
    count(*) AS trips,
    count(*) FILTER (delay > 86400) AS late_trips,
    count(*) FILTER (delay < 0) AS future_trips,
    avg(delay) AS mean_lag_seconds,
    max(delay) AS max_lag_seconds,
    count(DISTINCT $day(pickup)) AS pickup_days
FROM timed
GROUP BY landed_date
