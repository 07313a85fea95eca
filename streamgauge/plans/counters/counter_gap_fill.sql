WITH slots AS (
    SELECT
        computer,
        counter_name,
        floor(epoch_us(event_time) / 300000000)::BIGINT AS slot,
        count(*) AS samples,
        avg(counter_value) AS avg_value
    FROM $usable_samples(counter_samples)
    GROUP BY ALL
),
followed AS (
    SELECT
        *, lead(slot, 1, slot + 1) OVER (PARTITION BY computer, counter_name ORDER BY slot) AS next
    FROM slots
),
grid AS (SELECT *, unnest(range(slot, least(next, slot + 13))) AS covered FROM followed)
SELECT
    computer,
    counter_name,
    to_timestamp(covered * 300) AS slot_start,
    if(covered = slot, samples, 0) AS samples,
    avg_value,
    covered > slot AS is_filled
FROM grid
