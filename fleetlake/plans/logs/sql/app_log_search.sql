SELECT search_name,
       row_number() OVER (PARTITION BY search_name ORDER BY logged_at DESC NULLS LAST, log_id DESC)::INT AS place,
       log_id, logged_at, log_level, application, environment, server_name, message
FROM app_logs, unnest(['latest', 'level', 'application', 'environment']) AS saved (search_name)
WHERE CASE search_name WHEN 'level' THEN log_level = 'ERROR' WHEN 'application' THEN application ILIKE '%cobros%'
                       WHEN 'environment' THEN environment = 'production' ELSE true END
QUALIFY place <= 50
