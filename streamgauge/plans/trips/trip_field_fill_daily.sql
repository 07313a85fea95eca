WITH lines AS (SELECT $day(landed_at) AS landed_date, $object(body) AS j FROM trip_lines),
members AS (SELECT landed_date, unnest($members(j), recursive := true) FROM lines),
days AS (SELECT landed_date, count(*) AS records FROM lines WHERE j IS NOT NULL GROUP BY ALL),
grid AS (SELECT *, unnest((SELECT list(DISTINCT key) FROM members)) AS key FROM days),
fills AS (
    SELECT landed_date, key, count(*) AS filled
    FROM members
    WHERE value::VARCHAR NOT IN ('null', '""')
    GROUP BY ALL
)
SELECT
    landed_date,
    key AS field_name,
    records,
    coalesce(filled, 0) AS filled,
    coalesce(filled, 0) / records AS fill_rate,
    lag(fill_rate) OVER (PARTITION BY key ORDER BY landed_date) AS previous_fill_rate
FROM grid LEFT JOIN fills USING (landed_date, key)
