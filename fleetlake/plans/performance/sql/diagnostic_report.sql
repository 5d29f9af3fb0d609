WITH sessions AS ({{current_sessions}}), delivered AS ({{distinct_events}}),
items (section, source, since) AS (
    SELECT 'connections', instance, query_start FROM sessions
    UNION ALL SELECT 'busy', instance, query_start FROM sessions WHERE state != 'idle'
    UNION ALL SELECT 'blocking', instance, w.query_start FROM sessions w JOIN sessions b USING (instance)
              WHERE w.wait_type = 'Lock' AND list_contains(w.blocked_by, b.pid)
    UNION ALL SELECT 'long_queries', instance, query_start FROM sessions WHERE state = 'active' AND age_s > 300
    UNION ALL SELECT 'backlog', origin, created_at FROM delivered WHERE NOT processed
    UNION ALL SELECT 'recent_errors', origin, created_at FROM delivered
              WHERE is_error AND created_at > as_of - INTERVAL 1 HOUR
)
SELECT section, count(source) AS findings, count(DISTINCT source) AS affected, min(since) AS oldest_at
FROM unnest(['connections', 'busy', 'blocking', 'long_queries', 'backlog', 'recent_errors']) AS sections (section)
LEFT JOIN items USING (section)
GROUP BY section
