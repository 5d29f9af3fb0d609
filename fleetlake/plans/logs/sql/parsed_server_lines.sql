-- The distinct server lines, with the fields of those that are entries.
SELECT instance, file_path, line_no, line_text,
       CASE WHEN f.time NOT LIKE '0000%' THEN try_strptime(f.time, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M:%S.%g']) END
           AS logged_at,
       logged_at IS NOT NULL AS parsed,
       CASE WHEN parsed THEN f.pid::INT END AS pid,
       CASE WHEN parsed AND f.identity != '' THEN f.who END AS user_name,
       CASE WHEN parsed AND f.identity != '' THEN f.db END AS db_name,
       CASE WHEN parsed THEN f.level END AS log_level,
       if(parsed, f.message, line_text) AS message
FROM (
    SELECT DISTINCT *, regexp_extract(
        line_text,
        '(?s)^(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(?:\.\d{3})?) UTC \[(\d{1,9})\] (([^ @]*)@([^ ]*) )?'
        || '(LOG|WARNING|ERROR|FATAL|PANIC|DEBUG|INFO|NOTICE|DETAIL|HINT|CONTEXT|STATEMENT): +(.*)',
        ['time', 'pid', 'identity', 'who', 'db', 'level', 'message']) AS f
    FROM log_lines WHERE job = 'server'
)
