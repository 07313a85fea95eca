WITH records AS (
    SELECT
        record_id,
        session_id,
        strlen(concat(message, exception_message, stack)) AS size,
        count(*) - 1 AS further_copies
    FROM log_records
    GROUP BY ALL
)
SELECT
    CASE grouping(user_name, notebook_name)
        WHEN 0 THEN 'notebook'
        WHEN 1 THEN 'user'
        ELSE 'total'
    END AS scope,
    user_name,
    notebook_name,
    count(*) AS records,
    sum(size)::BIGINT AS text_bytes,
    sum(further_copies)::BIGINT AS repeated_rows,
    sum(further_copies * size)::BIGINT AS repeated_bytes
FROM records LEFT JOIN app_sessions USING (session_id)
GROUP BY ROLLUP (user_name, notebook_name)
HAVING count(*) > 0
