WITH tried AS (SELECT *, count(*) AS tries FROM metric_uploads GROUP BY ALL),
uploads AS (SELECT *, len($objects(body)) AS elements FROM tried)
SELECT
    upload_id,
    stream_name,
    CASE
        WHEN opened_at IS NULL OR opened_at > sent_at THEN 'unknown_stream'
        WHEN elements IS NULL THEN 'malformed'
        WHEN elements = 0 THEN 'empty'
        ELSE 'accepted'
    END AS status,
    if(status = 'accepted', elements, 0)::INTEGER AS rows_accepted,
    tries
FROM uploads
LEFT JOIN (SELECT stream_name, min(declared_at) AS opened_at FROM rule_columns GROUP BY ALL)
    USING (stream_name)
