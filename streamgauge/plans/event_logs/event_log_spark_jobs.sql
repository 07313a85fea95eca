WITH lines AS (SELECT *, $object(body) AS j, j->>'Event' AS event FROM event_log_lines),
timed AS (
    SELECT
        *,
        $bigint(j->>'Job ID') AS job_id,
        CASE event
            WHEN 'SparkListenerJobStart' THEN $bigint(j->>'Submission Time')
            WHEN 'SparkListenerJobEnd' THEN $bigint(j->>'Completion Time')
        END AS millis
    FROM lines
),
marks AS (
    SELECT DISTINCT ON (session_id, event, job_id, millis) *
    FROM timed
    WHERE job_id IS NOT NULL AND millis BETWEEN 0 AND 253402300799999
    ORDER BY line_id
),
starts AS (
    SELECT
        *,
        j->'Properties'->>'runId' AS run_id,
        lead(millis) OVER (PARTITION BY session_id, job_id ORDER BY millis) AS next_start
    FROM marks
    WHERE event = 'SparkListenerJobStart'
),
paired AS (
    SELECT *, (
        SELECT min(ends.millis)
        FROM marks AS ends
        WHERE ends.event = 'SparkListenerJobEnd'
            AND ends.session_id = starts.session_id
            AND ends.job_id = starts.job_id
            AND ends.millis >= starts.millis
            AND (ends.millis < next_start OR next_start IS NULL)
    ) AS end_millis
    FROM starts
),
names AS (
    SELECT DISTINCT ON (run_id) j->>'runId' AS run_id, j->>'name' AS query_name
    FROM lines
    WHERE ends_with(event, '$QueryStartedEvent')
    ORDER BY line_id
)
SELECT
    line_id,
    session_id,
    job_id,
    run_id,
    query_name,
    j->'Properties'->>'description' AS description,
    epoch_ms(millis) AT TIME ZONE 'UTC' AS submitted_at,
    epoch_ms(end_millis) AT TIME ZONE 'UTC' AS completed_at,
    end_millis - millis AS duration_ms
FROM paired LEFT JOIN names USING (run_id)
