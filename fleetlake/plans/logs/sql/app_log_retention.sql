SELECT logged_at::DATE AS log_date, count(*) AS rows_before,
       count(*) FILTER (logged_at < (SELECT max(logged_at) FROM app_logs) - INTERVAL 2 DAY) AS rows_deleted,
       rows_before - rows_deleted AS rows_kept
FROM app_logs
GROUP BY log_date
