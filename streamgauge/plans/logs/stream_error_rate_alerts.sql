WITH windowed AS (
    SELECT DISTINCT
        record_id,
        dimensions['notebook_name'] AS notebook_name,
        to_timestamp((floor(epoch_us(ts) / 300000000) - unnest([0, 1])) * 300) AS window_start,
        $is_error(level) AS is_error
    FROM log_records
)
SELECT
    notebook_name,
    window_start,
    count(*) AS records,
    count(*) FILTER (is_error) AS errors,
    errors / records AS error_rate
FROM windowed
GROUP BY notebook_name, window_start
HAVING errors >= 5 AND 5 * errors >= records
