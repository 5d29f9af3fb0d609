SELECT time_bucket(INTERVAL 10 MINUTE, created_at) AS bucket_start, severity,
       count(*) FILTER (received_at <= created_at + INTERVAL 10 MINUTE) AS on_time,
       count(*) FILTER (received_at > created_at + INTERVAL 10 MINUTE) AS late
FROM (SELECT DISTINCT * FROM app_events)
GROUP BY ALL
