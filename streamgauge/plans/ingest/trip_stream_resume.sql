WITH seen AS (
    SELECT
        line_id,
        file_path,
        if($day(landed_at) < '2025-03-10', 1, 3) AS added_by,
        unnest(range(added_by, 5)) AS run_no
    FROM trip_lines
    WHERE $object(body) IS NOT NULL
)
SELECT
    run_no::INTEGER AS run_no,
    count(*) FILTER (added_by = run_no) AS rows_added,
    count(line_id) AS table_rows,
    count(DISTINCT line_id) AS distinct_lines,
    count(DISTINCT file_path) AS files
FROM range(1, 5) AS runs (run_no) LEFT JOIN seen USING (run_no)
GROUP BY runs.run_no
