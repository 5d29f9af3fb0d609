WITH labelled AS MATERIALIZED (
    SELECT instance, file_path, line_no, job, pid, user_name, db_name, log_level, line_text
    FROM (SELECT DISTINCT * FROM log_lines)
    LEFT JOIN (SELECT *, 'server' AS job FROM ({{parsed_server_lines}})) USING (instance, file_path, line_no, job, line_text)
)
SELECT 'checks' AS search_name, * FROM labelled WHERE job = 'validate' AND regexp_matches(line_text, 'PASS|FAIL')
UNION ALL
SELECT 'database_errors', * FROM labelled WHERE db_name = 'comercio' AND log_level IN ('ERROR', 'FATAL', 'PANIC')
UNION ALL
SELECT 'processes', * FROM labelled WHERE pid % 100 IN (25, 45)
UNION ALL
SELECT 'slow_writes', * FROM labelled
WHERE starts_with(user_name, 'svc_')
    AND regexp_matches(line_text, '(?s)duration: [0-9]{4,}[.][0-9]+ ms.*(UPDATE|DELETE)')
UNION ALL
SELECT 'locks', * FROM labelled
WHERE regexp_matches(translate(line_text, 'DEALOCKWIT', 'dealockwit'), '(?s)deadlock|wait.*lock')
UNION ALL
SELECT 'addresses', * FROM labelled WHERE regexp_matches(line_text, '[0-9]+([.][0-9]+){3}')
