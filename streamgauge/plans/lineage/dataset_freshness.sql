WITH batches AS (SELECT *, ts + to_milliseconds(batch_duration) AS ended_at FROM query_progress),
writes AS (
    SELECT
        $dataset(sink.description) AS dataset,
        count(DISTINCT query_id) AS writers,
        max(ended_at) AS last_written_at
    FROM batches
    WHERE coalesce(nullif(sink.num_output_rows, -1), num_input_rows) > 0
    GROUP BY dataset
),
reads AS (
    SELECT
        $dataset(input.description) AS dataset,
        count(DISTINCT query_id) AS readers,
        max(ts) AS last_read_at
    FROM (SELECT query_id, ts, num_input_rows, unnest(sources) AS input FROM batches)
    WHERE coalesce(nullif(input.num_input_rows, -1), num_input_rows) > 0
    GROUP BY dataset
)
SELECT
    dataset,
    coalesce(writers, 0) AS writers,
    coalesce(readers, 0) AS readers,
    last_written_at,
    last_read_at,
    coalesce(last_written_at > last_read_at, last_written_at IS NOT NULL) AS has_unread_rows,
    (epoch_us((SELECT max(ended_at) FROM batches)) - epoch_us(last_written_at)) // 1000000
        AS age_seconds
FROM writes FULL JOIN reads USING (dataset)
WHERE dataset IS NOT NULL
