WITH latest AS ({{current_statements}}),
candidates AS (SELECT * FROM latest WHERE NOT contains(lower(query_text), 'pg_stat')),
findings (instance, alert_type, snapshot_id, measure, is_critical) AS (
    (SELECT instance, 'slow_query', snapshot_id, mean_ms, mean_ms >= 1000 FROM candidates
     WHERE mean_ms > 100 AND calls > 10
     QUALIFY row_number() OVER (PARTITION BY instance ORDER BY mean_ms DESC, snapshot_id) <= 5)
    UNION ALL
    (SELECT instance, 'temp_files', snapshot_id, temp_blks, false FROM candidates WHERE temp_blks > 100
     QUALIFY row_number() OVER (PARTITION BY instance ORDER BY temp_blks DESC, snapshot_id) <= 3)
    UNION ALL
    SELECT instance, 'low_cache_hit', NULL, 100 * sum(blks_hit) / nullif(sum(blks_hit + blks_read), 0) AS pct, pct < 95
    FROM latest GROUP BY instance HAVING pct < 99
    UNION ALL
    SELECT instance, 'lock_contention', NULL, sum(ticks) AS n, n >= 1000
    FROM session_samples WHERE wait_type = 'Lock' GROUP BY instance HAVING n >= 100
    UNION ALL
    SELECT instance, 'blocked_sessions', NULL, count(*) AS n, n > 10
    FROM ({{current_sessions}}) WHERE wait_type = 'Lock' GROUP BY instance HAVING n >= 3
)
SELECT * EXCLUDE (is_critical), if(is_critical, 'CRITICO', 'ATENCION') AS severity FROM findings
