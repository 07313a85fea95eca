WITH RECURSIVE flows AS (FROM $flows(query_progress)),
feeds AS (
    SELECT DISTINCT writers.query_id AS writer, readers.query_id AS reader
    FROM flows AS writers JOIN flows AS readers ON writers.sink = readers.source
),
last_ends AS (SELECT DISTINCT ON (query_id) * FROM run_ends ORDER BY seen_at DESC, run_id DESC),
reached (failed_query_id, affected_query_id, hops, failed_at)
USING KEY (failed_query_id, affected_query_id) AS (
    SELECT query_id, query_id, 0, seen_at
    FROM last_ends
    WHERE exception_text IS NOT NULL AND NOT EXISTS (
        FROM run_starts WHERE run_starts.query_id = last_ends.query_id AND ts > seen_at
    )
    UNION ALL
    SELECT DISTINCT reached.failed_query_id, reader, reached.hops + 1, reached.failed_at
    FROM reached
    JOIN feeds ON writer = reached.affected_query_id
    ANTI JOIN recurring.reached AS known
        ON known.failed_query_id = reached.failed_query_id AND known.affected_query_id = reader
)
SELECT * FROM reached WHERE hops > 0
