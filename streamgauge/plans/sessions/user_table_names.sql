SELECT
    user_name,
    regexp_replace(user_name, '[^a-zA-Z0-9]', '_', 'g') || '_nytaxi' AS table_name,
    count(*) AS sessions,
    count(*) OVER (PARTITION BY lower(table_name)) AS users_sharing
FROM app_sessions
GROUP BY user_name
