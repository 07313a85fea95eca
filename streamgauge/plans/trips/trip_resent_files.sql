WITH files AS (
    SELECT file_path, row_number() OVER (ORDER BY min(landed_at), file_path) AS file_no
    FROM trip_lines
    GROUP BY file_path
),
held AS (
    SELECT DISTINCT file_path, body
    FROM trip_lines
    WHERE (($object(body))->>'tpep_pickup_datetime') IS NOT NULL
),
traced AS (
    SELECT file_path, nullif(min(file_no) OVER (PARTITION BY body), file_no) AS origin_no
    FROM held JOIN files USING (file_path)
),
main_origins AS (
    SELECT DISTINCT ON (traced.file_path) traced.file_path, files.file_path AS origin_file
    FROM traced JOIN files ON file_no = origin_no
    GROUP BY traced.file_path, files.file_path, origin_no
    ORDER BY count(*) DESC, origin_no
)
SELECT
    file_path,
    count(*) AS trips,
    count(origin_no) AS seen_before,
    CASE seen_before WHEN 0 THEN 'new' WHEN trips THEN 'resent' ELSE 'overlapping' END AS status,
    origin_file
FROM traced LEFT JOIN main_origins USING (file_path)
GROUP BY file_path, origin_file
