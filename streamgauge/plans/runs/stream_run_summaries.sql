WITH batches AS (
    SELECT DISTINCT
        run_id,
        batch_id,
        $bigint(observed_metrics['metric']['cnt']) AS cnt,
        $double(observed_metrics['metric']['avg_value']) AS mean
    FROM query_progress
)
SELECT
    run_id,
    query_name,
    exception_text IS NOT NULL AS failed,
    coalesce(sum(cnt), 0)::BIGINT AS total_rows,
    count(mean) AS num_batches,
    coalesce(avg(mean), 0) AS overall_avg_value,
    (epoch_us(seen_at) - epoch_us(ts)) / 1000000 AS total_time_taken
FROM (SELECT DISTINCT * FROM run_ends)
LEFT JOIN (SELECT DISTINCT * FROM run_starts) USING (run_id)
LEFT JOIN batches USING (run_id)
GROUP BY run_id, query_name, exception_text, seen_at, ts
