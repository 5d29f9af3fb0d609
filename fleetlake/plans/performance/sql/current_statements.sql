SELECT *, NOT contains(lower(query_text), 'pg_stat_statements') AS is_workload
FROM statement_stats
QUALIFY captured_at = max(captured_at) OVER (PARTITION BY instance)
