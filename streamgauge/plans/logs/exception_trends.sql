WITH records AS (
    SELECT DISTINCT
        record_id,
        exception_type,
        $is_error(level) AS is_error,
        ts >= TIMESTAMPTZ '2025-03-10 00:00:00Z' AS is_after,
        regexp_extract_all(stack, '(?m)^ *File "(.*)", line \d+, in (.*)$', 1)[-1] AS frame_file,
        regexp_extract_all(stack, '(?m)^ *File "(.*)", line \d+, in (.*)$', 2)[-1] AS frame_function
    FROM log_records
    WHERE ts >= TIMESTAMPTZ '2025-03-03 00:00:00Z' AND ts < TIMESTAMPTZ '2025-03-17 00:00:00Z'
),
problems AS (
    SELECT
        exception_type,
        frame_file,
        frame_function,
        count(*) FILTER (NOT is_after) AS records_before,
        count(*) FILTER (is_after) AS records_after,
        (SELECT nullif(count(*) FILTER (NOT is_after), 0) FROM records) AS all_before,
        (SELECT nullif(count(*) FILTER (is_after), 0) FROM records) AS all_after,
        count(*) / (SELECT count(*) FROM records) AS share
    FROM records
    WHERE is_error
    GROUP BY exception_type, frame_file, frame_function
)
SELECT
    * EXCLUDE (all_before, all_after, share),
    (records_after / all_after - records_before / all_before)
        / nullif(sqrt(share * (1 - share) * (1 / all_before + 1 / all_after)), 0) AS score,
    CASE
        WHEN score IS NULL THEN 'unknown'
        WHEN abs(score) < 3 THEN 'steady'
        WHEN records_before = 0 THEN 'new'
        WHEN records_after = 0 THEN 'gone'
        ELSE if(score > 0, 'rising', 'falling')
    END AS trend
FROM problems
