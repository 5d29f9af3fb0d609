SELECT instance, file_path, min(line_no) AS first_line_no, max(line_no) AS last_line_no, count(*) AS line_count,
       string_agg(line_text, chr(10) ORDER BY line_no) AS record_text
FROM (
    SELECT *, count(*) FILTER (regexp_matches(line_text, '^\d{4}-\d\d-\d\d'))
                  OVER (PARTITION BY instance, file_path ORDER BY line_no) AS record_no
    FROM (SELECT DISTINCT * FROM log_lines WHERE job = 'server')
)
GROUP BY instance, file_path, record_no
