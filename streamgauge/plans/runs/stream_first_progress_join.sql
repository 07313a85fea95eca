SELECT
    starts.run_id,
    starts.query_id,
    starts.ts AS started_at,
    count(batch_id) AS early_batches,
    first(batch_id ORDER BY batches.ts, batch_id) AS first_batch_id,
    min(batches.ts) AS first_progress_at,
    if(early_batches > 0, 'progressing', 'silent') AS status
FROM (SELECT DISTINCT * FROM run_starts) AS starts
LEFT JOIN (SELECT DISTINCT * FROM query_progress) AS batches
    ON batches.run_id = starts.run_id
    AND batches.ts BETWEEN starts.ts AND starts.ts + INTERVAL 60 SECONDS
GROUP BY starts.run_id, starts.query_id, starts.ts
