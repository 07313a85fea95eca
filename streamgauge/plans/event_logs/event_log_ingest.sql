SELECT
    line_id,
    session_id,
    kind,
    run_id,
    j->>'id' AS query_id,
    j->>'name' AS query_name,
    $iso_time(j->>'timestamp') AS ts,
    batch_id,
    $bigint(j->>'numInputRows') AS num_input_rows,
    j->>'exception' AS exception_text,
    j->>'errorClassOnException' AS error_class
FROM $first_events(event_log_lines)
