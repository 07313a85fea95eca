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
    coalesce(sum(cnt), 0)::BIGINT AS total_rows,
    count(mean) AS num_batches,
    coalesce(avg(mean), 0) AS overall_avg_value,
    sum(mean * cnt) / nullif(sum(cnt) FILTER (mean IS NOT NULL), 0) AS weighted_avg_value
FROM batches
GROUP BY run_id
