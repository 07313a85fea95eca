WITH runs AS (
    SELECT run_id, ts, seen_at, $hour(ts) AS hour_start
    FROM (SELECT DISTINCT * FROM run_starts) JOIN (SELECT DISTINCT * FROM run_ends) USING (run_id)
    WHERE seen_at > ts
),
instants AS (
    SELECT hour_start, ts AS instant FROM runs UNION SELECT hour_start, hour_start FROM runs
),
levels AS (
    SELECT instants.*, count(*) AS active, count(*) FILTER (ts = instant) AS starts
    FROM instants JOIN runs ON ts <= instant AND instant < seen_at
    GROUP BY ALL
)
SELECT
    hour_start,
    sum(starts)::BIGINT AS runs_started,
    max(active) AS peak_runs,
    first(instant ORDER BY active DESC, instant) AS peak_at
FROM levels
GROUP BY hour_start
