SELECT instance, date_trunc('hour', logged_at) AS hour_start, user_name, count(*) AS entries,
       count(*) FILTER (log_level IN ('ERROR', 'FATAL', 'PANIC')) AS errors,
       count(*) FILTER (log_level = 'WARNING') AS warnings,
       count(*) FILTER (starts_with(message, 'connection received')) AS connections,
       count(ms) AS timed, sum(ms) AS total_ms, max(ms) AS max_ms
FROM (
    SELECT *, nullif(regexp_extract(message, '^duration: (\d+(\.\d+)?) ms', 1), '')::DOUBLE AS ms
    FROM ({{server_entries}})
)
GROUP BY ALL
