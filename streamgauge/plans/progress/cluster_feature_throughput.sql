WITH batches AS (
    SELECT
        *,
        coalesce(lower(cluster_feature), 'unknown') AS feature,
        1000 * sum(num_input_rows) OVER name / sum(batch_duration) OVER name AS usual_speed
    FROM (SELECT DISTINCT * FROM query_progress) LEFT JOIN app_sessions USING (session_id)
    WHERE num_input_rows > 0 AND batch_duration > 0
    WINDOW name AS (PARTITION BY query_name)
)
SELECT
    query_name,
    feature AS cluster_feature,
    count(*) AS batches,
    count(DISTINCT session_id) AS sessions,
    sum(num_input_rows)::BIGINT AS input_rows,
    1000 * sum(num_input_rows) / sum(batch_duration) AS rows_per_second,
    rows_per_second / any_value(usual_speed) AS relative_speed
FROM batches
GROUP BY query_name, feature
