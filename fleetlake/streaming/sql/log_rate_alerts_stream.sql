SELECT instance, date_trunc('minute', logged_at) + to_minutes(later) AS eval_at,
       count(*) FILTER (log_level = 'ERROR') / 300 AS error_rate,
       count(*) FILTER (log_level = 'WARNING') / 300 AS warning_rate,
       count(*) FILTER (log_level = 'LOG') / 300 AS log_rate,
       count(*) FILTER (contains(message, 'deadlock detected')) AS deadlocks,
       count(*) FILTER (log_level = 'FATAL') AS fatals,
       CASE WHEN fatals > 0 THEN 'critical' WHEN deadlocks > 0 THEN 'warning' END AS severity
FROM ({{server_entries}}), range(6) AS minutes (later)
WHERE logged_at > eval_at - INTERVAL 5 MINUTE AND logged_at <= eval_at
GROUP BY instance, eval_at
