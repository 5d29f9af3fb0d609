SELECT origin, severity, count(*) AS pending, min(created_at) AS oldest_at,
       first(event_id ORDER BY created_at, event_id) AS oldest_event_id,
       epoch(max(as_of) - oldest_at) / 60 AS age_minutes
FROM ({{distinct_events}})
WHERE NOT processed
GROUP BY origin, severity
