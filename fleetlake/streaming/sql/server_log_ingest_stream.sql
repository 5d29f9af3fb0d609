SELECT instance, file_path, line_no, parsed, logged_at, pid, user_name, db_name, log_level,
       CASE WHEN log_level IN ('ERROR', 'FATAL', 'PANIC') THEN 'critical' WHEN log_level = 'WARNING' THEN 'warning'
            WHEN log_level IN ('LOG', 'INFO', 'NOTICE', 'DETAIL', 'HINT') THEN 'info' END AS severity,
       message
FROM ({{parsed_server_lines}})
