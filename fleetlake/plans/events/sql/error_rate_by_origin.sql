SELECT origin, count(*) AS events, count(*) FILTER (is_error) AS errors, 100 * avg(is_error::INT) AS error_pct,
       max(created_at) FILTER (is_error) AS last_error_at,
       count(*) FILTER (created_at > as_of - INTERVAL 1 HOUR) AS hour_events,
       100 * avg(is_error::INT) FILTER (created_at > as_of - INTERVAL 1 HOUR) AS hour_error_pct
FROM ({{distinct_events}})
GROUP BY origin
