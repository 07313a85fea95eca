SELECT
    upload_id,
    row_no,
    $any_time(j->>'TimeGenerated') AS TimeGenerated,
    j->>'Application' AS Application,
    $bigint(j->>'LastRecordsCount') AS LastRecordsCount,
    $bigint(j->>'LastinputRowsPerSecond') AS LastinputRowsPerSecond,
    j->>'RequiredClusterfeature' AS RequiredClusterfeature,
    len(list_filter(list_distinct(json_keys(j)), lambda name: name NOT IN (
        'TimeGenerated', 'Application', 'LastRecordsCount', 'LastinputRowsPerSecond',
        'RequiredClusterfeature'
    )))::INTEGER AS dropped_fields
FROM $upload_elements(metric_uploads)
WHERE stream_name = 'Custom-ApacheSparkLogs_CL'
