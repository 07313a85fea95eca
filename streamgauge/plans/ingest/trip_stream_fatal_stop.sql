WITH days AS (
    SELECT
        $day(landed_at) AS landed_date,
        count(*) AS line_count,
        count(*) FILTER (reason = 'malformed') AS malformed_lines,
        count(j) AS objects
    FROM $checked_lines(trip_lines)
    GROUP BY landed_date
),
judged AS (SELECT *, min(landed_date) FILTER (malformed_lines > 0) OVER () AS failed_on FROM days)
SELECT
    landed_date,
    CASE
        WHEN landed_date = failed_on THEN 'failed'
        WHEN landed_date > failed_on THEN 'pending'
        ELSE 'committed'
    END AS status,
    line_count,
    malformed_lines,
    if(status = 'committed', objects, 0) AS table_rows
FROM judged
