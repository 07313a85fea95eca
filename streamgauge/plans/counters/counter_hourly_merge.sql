WITH delivered AS (
    SELECT
        *,
        CASE
            WHEN $day(exported_at) < '2025-03-08' THEN 1
            WHEN $day(exported_at) < '2025-03-13' THEN 2
            ELSE 3
        END AS delivery
    FROM $usable_samples(counter_samples)
)
SELECT
    computer,
    counter_name,
    $hour(event_time) AS hour_start,
    count(*) AS samples,
    min(counter_value) AS min_value,
    max(counter_value) AS max_value,
    avg(counter_value) AS avg_value,
    min(delivery) AS first_delivery,
    max(delivery) AS last_delivery
FROM delivered
GROUP BY computer, counter_name, hour_start
