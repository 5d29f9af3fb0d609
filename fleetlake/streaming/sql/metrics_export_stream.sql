WITH sessions AS (SELECT *, 'state="' || coalesce(state, '') || '"' AS labels FROM session_samples)
SELECT instance, captured_at AS ts, 'pg_stat_activity_count' AS metric, labels, count(*)::DOUBLE AS sample_value
FROM sessions GROUP BY ALL
UNION ALL
SELECT instance, captured_at, 'pg_stat_activity_max_duration_seconds', labels, max(epoch(captured_at - query_start))
FROM sessions WHERE query_start IS NOT NULL GROUP BY ALL
UNION ALL
SELECT instance, captured_at, 'pg_locks_count', 'granted="' || is_granted || '",mode="' || lock_mode || '"', count(*)
FROM ({{session_locks}}) WHERE is_granted IS NOT NULL AND lock_mode IS NOT NULL GROUP BY ALL
UNION ALL
SELECT instance, captured_at, 'pg_blocking_queries_blocked_count', '', count(blocked_pid)
FROM (SELECT DISTINCT instance, captured_at FROM sessions) LEFT JOIN ({{blocking_pairs}}) USING (instance, captured_at)
GROUP BY ALL
