WITH kept AS (
    SELECT DISTINCT ON (query_id, batch_id) * FROM query_progress ORDER BY ts DESC, run_id DESC
),
paired AS (
    SELECT later, earlier, unnest(range(1, len(later.sources) + 1)) AS source_no
    FROM kept AS later
    JOIN kept AS earlier
        ON earlier.query_id = later.query_id AND earlier.batch_id = later.batch_id - 1
)
SELECT
    later.query_id,
    later.batch_id,
    source_no::INTEGER AS source_no,
    later.run_id,
    later.sources[source_no].description AS description,
    earlier.sources[source_no].end_offset AS previous_end_offset,
    later.sources[source_no].start_offset AS start_offset,
    later.run_id <> earlier.run_id AS after_restart
FROM paired
WHERE previous_end_offset <> start_offset
