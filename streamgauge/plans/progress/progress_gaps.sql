WITH reported AS (
    SELECT
        query_id,
        batch_id,
        count(DISTINCT run_id) AS runs,
        lead(batch_id) OVER (PARTITION BY query_id ORDER BY batch_id) AS next_id
    FROM query_progress
    GROUP BY query_id, batch_id
)
SELECT
    query_id,
    batch_id + 1 AS first_batch_id,
    next_id - 1 AS last_batch_id,
    'missing' AS kind,
    next_id - batch_id - 1 AS batch_count,
    0::BIGINT AS runs
FROM reported
WHERE next_id > batch_id + 1
UNION ALL
SELECT query_id, batch_id, batch_id, 'replayed', 1, runs FROM reported WHERE runs > 1
