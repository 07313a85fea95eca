SELECT
    line_id,
    if(reason IS NULL, 'accepted', 'rejected') AS outcome,
    reason,
    if(reason IS NULL, NULL, body) AS raw_line,
    if(reason IS NULL, pickup, NULL) AS tpep_pickup_datetime,
    if(reason IS NULL, dropoff, NULL) AS tpep_dropoff_datetime
FROM $checked_lines(trip_lines)
WHERE NOT is_blank
