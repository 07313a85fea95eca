SELECT DISTINCT ON (run_id, batch_id)
    run_id,
    batch_id,
    batch_duration,
    app_sessions.computer,
    sample_id,
    event_time AS sampled_at,
    counter_value AS cpu_percent
FROM (SELECT DISTINCT * FROM query_progress)
LEFT JOIN app_sessions USING (session_id)
LEFT JOIN (FROM $usable_samples(counter_samples) WHERE counter_name = 'cpu_percent') AS readings
    ON readings.computer = app_sessions.computer
    AND event_time BETWEEN ts - INTERVAL 15 MINUTES AND ts
ORDER BY event_time DESC, sample_id DESC
