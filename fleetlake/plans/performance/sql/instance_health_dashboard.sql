SELECT instance, captured_at, count(*) AS sessions, count(*) FILTER (state = 'active') AS active,
       count(*) FILTER (state = 'idle') AS idle, count(*) FILTER (state = 'idle in transaction') AS idle_in_tx,
       count(*) FILTER (wait_type = 'Lock') AS blocked, max(age_s) FILTER (state = 'active') AS max_active_s,
       coalesce(sum(len([l FOR l IN lock_list IF l IS NOT NULL])), 0)::BIGINT AS lock_count,
       coalesce(sum(ungranted), 0)::BIGINT AS locks_waiting,
       coalesce(max(age_s) FILTER (ungranted > 0), 0) AS max_wait_s,
       CASE WHEN locks_waiting = 0 THEN 'green' WHEN max_wait_s < 5 THEN 'yellow' WHEN max_wait_s < 30 THEN 'orange'
            ELSE 'red' END AS light
FROM (
    SELECT *, epoch(captured_at - query_start) AS age_s, len([l FOR l IN lock_list IF NOT l.is_granted]) AS ungranted
    FROM session_samples
)
GROUP BY instance, captured_at
