SELECT *, epoch(captured_at - query_start) AS age_s
FROM session_samples
QUALIFY captured_at = max(captured_at) OVER (PARTITION BY instance)
