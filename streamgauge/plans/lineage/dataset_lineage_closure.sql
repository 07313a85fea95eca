WITH RECURSIVE edges AS (
    SELECT DISTINCT source, sink FROM $flows(query_progress) WHERE source <> sink
),
paths (upstream, downstream, hops) USING KEY (upstream, downstream) AS (
    SELECT source, sink, 1 FROM edges
    UNION ALL
    SELECT DISTINCT paths.upstream, sink, paths.hops + 1
    FROM paths
    JOIN edges ON source = paths.downstream
    ANTI JOIN recurring.paths AS known
        ON known.upstream = paths.upstream AND known.downstream = sink
)
SELECT upstream, downstream, hops FROM paths WHERE upstream <> downstream
