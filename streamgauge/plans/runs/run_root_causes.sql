WITH crashes AS (
    SELECT DISTINCT *, string_split(exception_text, chr(10) || 'Caused by: ')[-1] AS innermost
    FROM run_ends
    WHERE exception_text IS NOT NULL
)
SELECT
    nullif(regexp_extract(innermost, '^([\w.$]+)(:|\n|$)', 1), '') AS root_exception,
    nullif(regexp_extract(innermost, '\n\tat ([^\s(]+)', 1), '') AS thrown_in,
    count(*) AS runs,
    count(DISTINCT query_id) AS queries,
    min(seen_at) AS first_seen,
    max(seen_at) AS last_seen,
    last(run_id ORDER BY seen_at, run_id) AS latest_run_id
FROM crashes
GROUP BY ALL
