SELECT DISTINCT
    record_id,
    strftime(make_timestamp(epoch_us(ts)), '%Y-%d-%m %H:%M:%S.%f') AS day_first_text,
    strftime(make_timestamp(epoch_us(ts)), '%m/%d/%Y, %H:%M:%S') AS slash_text,
    date_trunc('second', ts) AS parsed_ts
FROM log_records
