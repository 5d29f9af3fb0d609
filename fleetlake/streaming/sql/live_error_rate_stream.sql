SELECT origin, time_bucket(INTERVAL 10 MINUTE, created_at) AS bucket_start, count(*) AS events,
       count(*) FILTER (is_error) AS errors, 100 * avg(is_error::INT) AS error_pct, 0::BIGINT AS late_events
FROM ({{distinct_events}})
GROUP BY ALL
