WITH runs AS (
    SELECT
        query_id,
        coalesce(started_at, first_batch, seen_at) AS began,
        greatest(began, coalesce(seen_at, last_batch)) AS ended,
        exception_text IS NOT NULL AS crashed
    FROM (SELECT DISTINCT query_id, run_id, ts AS started_at FROM run_starts)
    FULL JOIN (SELECT DISTINCT * FROM run_ends) USING (query_id, run_id)
    FULL JOIN (
        SELECT
            query_id,
            run_id,
            min(ts) AS first_batch,
            max(ts + to_milliseconds(batch_duration)) AS last_batch
        FROM query_progress
        GROUP BY query_id, run_id
    ) USING (query_id, run_id)
),
overlapping AS (
    SELECT *, max(ended) OVER (
        PARTITION BY query_id ORDER BY began ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) >= began AS continues
    FROM runs
),
numbered AS (
    SELECT
        *, count(*) FILTER (continues IS NOT TRUE) OVER (PARTITION BY query_id ORDER BY began) AS no
    FROM overlapping
),
spells AS (
    SELECT
        query_id,
        count(*) AS runs,
        count(*) FILTER (crashed) AS crashes,
        epoch_us(min(began)) AS opened,
        epoch_us(max(ended)) AS closed,
        arg_max(crashed, (ended, crashed)) AS broke
    FROM numbered
    GROUP BY query_id, no
),
pauses AS (
    SELECT
        *,
        lead(opened) OVER (PARTITION BY query_id ORDER BY opened) - closed AS recovery,
        coalesce(recovery, max(closed) OVER () - closed) AS pause
    FROM spells
)
SELECT
    query_id,
    sum(runs)::BIGINT AS runs,
    sum(crashes)::BIGINT AS crashes,
    count(recovery) FILTER (broke) AS recoveries,
    sum(closed - opened) / 1000000 AS up_seconds,
    sum(if(broke, pause, 0)) / 1000000 AS down_seconds,
    avg(recovery) FILTER (broke) / 1000000 AS mean_recovery_seconds,
    up_seconds / nullif(up_seconds + down_seconds, 0) AS availability
FROM pauses
GROUP BY query_id
