WITH RECURSIVE touches AS (
    SELECT DISTINCT query_id, unnest([source, sink]) AS dataset FROM $flows(query_progress)
),
linked (query_id, other) AS (
    SELECT query_id, query_id FROM touches
    UNION
    SELECT further.query_id, other
    FROM linked
    JOIN touches AS near USING (query_id)
    JOIN touches AS further USING (dataset)
    WHERE other < further.query_id
),
members AS (SELECT query_id, min(other) AS group_id FROM linked GROUP BY query_id),
sizes AS (
    SELECT
        group_id,
        count(DISTINCT query_id) AS group_queries,
        count(DISTINCT dataset) AS group_datasets
    FROM members JOIN touches USING (query_id)
    GROUP BY group_id
)
SELECT query_id, group_id, group_queries, group_datasets FROM members JOIN sizes USING (group_id)
