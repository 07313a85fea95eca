WITH states AS (
    SELECT
        *,
        coalesce(last_value(
            CASE WHEN counter_value >= 90 THEN true WHEN counter_value <= 70 THEN false END
            IGNORE NULLS
        ) OVER in_order, false) AS is_open
    FROM $usable_samples(counter_samples)
    WHERE counter_name = 'cpu_percent'
    WINDOW in_order AS (PARTITION BY computer ORDER BY event_time, sample_id)
),
changes AS (
    SELECT *, lag(is_open, 1, false) OVER in_order AS was_open
    FROM states
    WINDOW in_order AS (PARTITION BY computer ORDER BY event_time, sample_id)
),
numbered AS (
    SELECT *, count(*) FILTER (is_open AND NOT was_open) OVER in_order AS alert
    FROM changes
    WHERE is_open OR was_open
    WINDOW in_order AS (PARTITION BY computer ORDER BY event_time, sample_id)
)
SELECT
    any_value(sample_id) FILTER (NOT was_open) AS fired_sample_id,
    computer,
    min(event_time) AS fired_at,
    any_value(event_time) FILTER (NOT is_open) AS resolved_at,
    count(*) FILTER (is_open) AS samples,
    max(counter_value) AS peak_value
FROM numbered
GROUP BY computer, alert
