-- Expressions and subqueries that the SQL files of the jobs share. A file writes `$name(x)`, and
-- gets the text below `-- $name` with x in place of each `@x`.

-- $is_json
-- DuckDB also accepts NaN, Infinity and trailing commas, which JSON doesn't have.
(json_valid(@x) AND NOT regexp_matches(
    regexp_replace(@x, '"([^"\\]|\\.)*"', '0', 'g'), '(?i)nan|inf|,\s*[\]}]'
))

-- $object
CASE WHEN $is_json(@x) AND regexp_matches(@x, '^\s*\{') THEN @x::JSON END

-- $array
CASE WHEN $is_json(@x) AND regexp_matches(@x, '^\s*\[') THEN json_extract(@x::JSON, '$[*]') END

-- $objects
list_transform([$array(@x)], lambda items: if(
    len(list_filter(items, lambda item: json_type(item) IS DISTINCT FROM 'OBJECT')) = 0, items, NULL
))[1]

-- $members
list_transform(list_distinct(json_keys(@x)), lambda name: {
    'key': name,
    'value': coalesce(
        json_extract(@x, '/' || replace(replace(name, '~', '~0'), '/', '~1')), 'null'::JSON
    )
})

-- $kind
CASE json_type(@x)
    WHEN 'VARCHAR' THEN 'string'
    WHEN 'BIGINT' THEN 'number'
    WHEN 'UBIGINT' THEN 'number'
    WHEN 'DOUBLE' THEN 'number'
    ELSE lower(nullif(json_type(@x), 'NULL'))
END

-- $iso_time
CASE WHEN NOT starts_with(@x, '0000') AND regexp_full_match(
    @x,
    '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?'
        || '(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))?'
) THEN TRY_CAST(@x || if(regexp_matches(@x, '(Z|[+-]\d\d:\d\d)$'), '', 'Z') AS TIMESTAMPTZ) END

-- $any_time
$iso_time(regexp_replace(@x, '^(\d\d)/(\d\d)/(\d{4}), (\d\d:\d\d:\d\d)$', '\3-\1-\2 \4'))

-- $bigint
CASE WHEN regexp_full_match(@x, '-?(0|[1-9]\d*)') THEN TRY_CAST(@x AS BIGINT) END

-- $double
CASE
    WHEN regexp_full_match(@x, '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?')
        AND isfinite(TRY_CAST(@x AS DOUBLE))
    THEN TRY_CAST(@x AS DOUBLE)
END

-- $day
CAST(make_timestamp(epoch_us(@x)) AS DATE)

-- $hour
to_timestamp(floor(epoch_us(@x) / 3600000000) * 3600)

-- $level
lower(trim(@x, ' '))

-- $is_error
coalesce($level(@x) IN ('error', 'exception'), false)

-- $end_status
CASE
    WHEN @x IS NULL THEN 'finished'
    WHEN contains(@x, 'UnknownFieldException') THEN 'schema_change'
    ELSE 'failed'
END

-- $dataset
nullif(regexp_extract(@x, '(?s)^[^\[]*\[(/.*)\]$', 1), '')

-- $checked_lines
(
    SELECT
        *,
        trim(body, ' ') = '' AS is_blank,
        $iso_time(j->>'tpep_pickup_datetime') AS pickup,
        $iso_time(j->>'tpep_dropoff_datetime') AS dropoff,
        CASE
            WHEN j IS NULL AND NOT is_blank THEN 'malformed'
            WHEN pickup IS NULL AND (j->>'tpep_pickup_datetime') IS NOT NULL
                THEN 'bad_pickup_time'
            WHEN dropoff IS NULL AND (j->>'tpep_dropoff_datetime') IS NOT NULL
                THEN 'bad_dropoff_time'
        END AS reason
    FROM (SELECT *, $object(body) AS j FROM @x)
)

-- $usable_samples
(
    SELECT DISTINCT
        sample_id,
        computer,
        exported_at,
        coalesce($iso_time(time_generated), $iso_time(sample_time)) AS event_time,
        additional_context.counter_name,
        additional_context.counter_value
    FROM @x
    WHERE event_time IS NOT NULL
        AND computer IS NOT NULL
        AND additional_context.counter_name IS NOT NULL
        AND isfinite(additional_context.counter_value)
)

-- $upload_elements
(
    SELECT *, generate_subscripts(items, 1)::INTEGER AS row_no, unnest(items) AS j
    FROM (
        SELECT upload_id, stream_name, sent_at, $objects(body) AS items
        FROM (SELECT DISTINCT * FROM @x)
    )
)

-- $first_events
(
    SELECT DISTINCT ON (kind, run_id, batch_id) *
    FROM (
        SELECT
            line_id,
            session_id,
            lower(regexp_extract(line->>'Event', '[$]Query(Started|Progress|Terminated)Event$', 1))
                AS kind,
            if(kind = 'progress', line->'progress', line) AS j,
            j->>'runId' AS run_id,
            $bigint(j->>'batchId') AS batch_id
        FROM (SELECT *, $object(body) AS line FROM @x)
    )
    WHERE kind <> '' AND run_id IS NOT NULL
    ORDER BY line_id
)

-- $flows
(
    SELECT DISTINCT query_id, $dataset(input.description) AS source, $dataset(output) AS sink
    FROM (
        SELECT query_id, sink.description AS output, unnest(list_append(sources, NULL)) AS input
        FROM @x
    )
)
