SELECT origin, event_type, count(*) AS pairs, avg(response_ms) AS endpoint_avg_ms, avg(latency_ms) AS payload_avg_ms
FROM ({{distinct_events}}) JOIN app_logs ON contains(endpoint, split_part(origin, '-', 1))
WHERE created_at > as_of - INTERVAL 7 DAY AND response_ms IS NOT NULL
GROUP BY ALL
ORDER BY pairs DESC, origin, event_type
LIMIT 20
