SELECT
    run_id,
    batch_id,
    j->>'id' AS query_id,
    session_id,
    $iso_time(j->>'timestamp') AS ts,
    $bigint(j->>'batchDuration') AS batch_duration,
    coalesce(
        $bigint(j->>'numInputRows'),
        list_sum([$bigint(part) FOR part IN (j->>'$.sources[*].numInputRows')])::BIGINT
    ) AS num_input_rows,
    coalesce(
        $double(j->>'processedRowsPerSecond'),
        list_sum([$double(part) FOR part IN (j->>'$.sources[*].processedRowsPerSecond')])
    ) AS processed_rows_per_second,
    $bigint(j->>'$.durationMs.addBatch') AS add_batch_ms,
    j->>'$.sources[0].description' AS source_description,
    j->>'$.sink.description' AS sink_description
FROM $first_events(event_log_lines)
WHERE kind = 'progress'
    AND batch_id IS NOT NULL
    AND query_id IS NOT NULL
    AND ts IS NOT NULL
    AND batch_duration IS NOT NULL
    AND num_input_rows IS NOT NULL
