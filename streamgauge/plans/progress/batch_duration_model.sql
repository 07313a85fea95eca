SELECT
    query_id,
    count(*) AS batches,
    regr_intercept(batch_duration, num_input_rows) AS overhead_ms,
    regr_slope(batch_duration, num_input_rows) AS ms_per_row,
    if(count(DISTINCT batch_duration) > 1, corr(batch_duration, num_input_rows) ** 2, NULL)
        AS r_squared
FROM (SELECT DISTINCT * FROM query_progress)
GROUP BY query_id
HAVING count(*) >= 10 AND count(DISTINCT num_input_rows) >= 2
