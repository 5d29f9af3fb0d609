SELECT instance, captured_at, w.pid AS blocked_pid, b.pid AS blocking_pid, w.user_name AS blocked_user,
       b.user_name AS blocking_user, b.state AS blocking_state, b.query_text AS blocking_query,
       epoch(captured_at - w.query_start) AS wait_s
FROM session_samples w JOIN session_samples b USING (instance, captured_at)
WHERE w.wait_type = 'Lock' AND list_contains(w.blocked_by, b.pid)
