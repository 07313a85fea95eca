WITH heartbeats AS (
    SELECT DISTINCT computer, coalesce($iso_time(time_generated), $iso_time(sample_time)) AS beat
    FROM counter_samples
    WHERE computer IS NOT NULL AND beat IS NOT NULL
),
pauses AS (
    SELECT
        computer,
        beat AS silent_from,
        lead(beat) OVER (PARTITION BY computer ORDER BY beat) AS resumed_at,
        epoch_us(coalesce(resumed_at, max(beat) OVER ())) - epoch_us(beat) AS micros
    FROM heartbeats
)
SELECT computer, silent_from, resumed_at, micros // 1000000 AS silent_seconds
FROM pauses
WHERE micros > 900000000
