WITH timed AS (
    SELECT DISTINCT
        *, $iso_time(time_generated) AS generated_at, $iso_time(sample_time) AS sampled_at
    FROM counter_samples
)
SELECT
    sample_id,
    coalesce(generated_at, sampled_at) AS event_time,
    CASE
        WHEN generated_at IS NOT NULL THEN 'time_generated'
        WHEN sampled_at IS NOT NULL THEN 'sample_time'
    END AS time_source,
    computer,
    additional_context.instance_name,
    additional_context.time_zone,
    additional_context.level,
    additional_context.counter_name,
    if(isfinite(additional_context.counter_value), additional_context.counter_value, NULL)
        AS counter_value
FROM timed
