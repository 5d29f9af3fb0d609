SELECT log_id, logged_at, log_level, application, environment,
       CASE WHEN logged_at IS NULL THEN 'time'
            WHEN coalesce(log_level, '') NOT IN ('DEBUG', 'INFO', 'WARNING', 'ERROR', 'CRITICAL') THEN 'level'
            WHEN application IS NULL OR length(application) > 100 THEN 'application'
            WHEN coalesce(environment, '') NOT IN ('production', 'staging', 'development', 'testing') THEN 'environment'
            WHEN message IS NULL THEN 'message' END AS reject_reason
FROM (
    SELECT * REPLACE (upper(trim(log_level, ' ')) AS log_level, lower(trim(environment, ' ')) AS environment)
    FROM app_logs
)
