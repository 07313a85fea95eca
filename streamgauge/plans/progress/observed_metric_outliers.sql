WITH measured AS (
    SELECT DISTINCT
        run_id,
        batch_id,
        query_id,
        query_name,
        ts,
        $bigint(observed_metrics['metric']['cnt']) AS cnt,
        $double(observed_metrics['metric']['avg_value']) AS avg_value
    FROM query_progress
    WHERE avg_value IS NOT NULL
),
medians AS (
    SELECT query_id, quantile_disc(avg_value, 0.5) AS usual_value
    FROM measured
    GROUP BY query_id
    HAVING count(*) >= 12
),
levels AS (
    SELECT
        query_id,
        usual_value,
        coalesce(
            1.4826 * nullif(quantile_disc(abs(avg_value - usual_value), 0.5), 0),
            1.2533 * nullif(avg(abs(avg_value - usual_value)), 0)
        ) AS spread
    FROM measured JOIN medians USING (query_id)
    GROUP BY query_id, usual_value
)
SELECT
    measured.*,
    usual_value,
    (avg_value - usual_value) / spread AS score,
    abs(score) > 3.5 AS is_outlier
FROM measured LEFT JOIN levels USING (query_id)
