SELECT event_type, severity, origin, count(*) AS events, count(*) FILTER (NOT processed) AS pending,
       avg(latency_ms) AS avg_latency_ms, max(created_at) AS last_event_at,
       100 * sum(count(*)) OVER (PARTITION BY severity) / sum(count(*)) OVER () AS severity_pct
FROM ({{distinct_events}})
GROUP BY event_type, severity, origin
