WITH matched AS (
    SELECT DISTINCT *, CASE job
        WHEN 'ha' THEN regexp_extract(
            line_text, '(?s)^(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d,\d{3}) (INFO|WARNING|ERROR|DEBUG|CRITICAL) +(.*)',
            ['time', 'status', 'message'])
        ELSE regexp_extract(
            line_text, '(?s)^\[(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d)\] +(INICIO|FIN|PASS|FAIL|INFO|ERROR) *:? *(.*)',
            ['time', 'status', 'message']) END AS f
    FROM log_lines WHERE job IN ('backup', 'validate', 'ha')
),
timed AS (
    SELECT *, CASE WHEN (job != 'validate' OR f.status IN ('PASS', 'FAIL')) AND f.time NOT LIKE '0000%'
                   THEN try_strptime(f.time, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M:%S,%g']) END AS logged_at
    FROM matched
)
SELECT instance, file_path, line_no, job, logged_at IS NOT NULL AS parsed, logged_at,
       if(parsed, f.status, NULL) AS status, if(parsed, f.message, line_text) AS message
FROM timed
