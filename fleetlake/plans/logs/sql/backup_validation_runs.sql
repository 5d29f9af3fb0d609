WITH lines AS (
    SELECT DISTINCT *, regexp_extract(line_text, '^\[[^\]]+\] +(INICIO|FIN|PASS|FAIL)', 1) AS status
    FROM log_lines WHERE job = 'validate'
)
SELECT instance, file_path, start_line_no,
       count(*) FILTER (status = 'PASS') AS passed, count(*) FILTER (status = 'FAIL') AS failed,
       CASE WHEN failed > 0 THEN 'failed' WHEN bool_or(status = 'FIN') THEN 'valid' ELSE 'unfinished' END AS verdict
FROM (
    SELECT *, max(line_no) FILTER (status = 'INICIO') OVER (PARTITION BY instance, file_path ORDER BY line_no)
                  AS start_line_no
    FROM lines
)
WHERE start_line_no IS NOT NULL
GROUP BY instance, file_path, start_line_no
