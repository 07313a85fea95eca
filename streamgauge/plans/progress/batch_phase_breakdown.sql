WITH entries AS (
    SELECT DISTINCT run_id, batch_id, query_id, unnest(map_entries(duration_ms), recursive := true)
    FROM query_progress
),
phases AS (
    SELECT *, row_number() OVER (PARTITION BY run_id, batch_id ORDER BY value DESC, key) AS place
    FROM entries
    WHERE value IS NOT NULL AND key <> 'triggerExecution'
)
SELECT
    query_id,
    key AS phase,
    count(*) AS batches,
    sum(value)::BIGINT AS total_ms,
    max(value) AS max_ms,
    sum(value) / nullif(sum(sum(value)) OVER (PARTITION BY query_id), 0) AS time_share,
    count(*) FILTER (place = 1) AS longest_in
FROM phases
GROUP BY query_id, key
