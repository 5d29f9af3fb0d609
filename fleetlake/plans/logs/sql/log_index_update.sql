SELECT job, count(*) AS lines, count(DISTINCT (instance, file_path)) AS files
FROM (SELECT DISTINCT * FROM log_lines)
GROUP BY job
