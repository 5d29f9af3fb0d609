WITH counted AS (
    SELECT *, epoch(captured_at - query_start) AS age_s,
           count(wait_event) OVER (PARTITION BY instance, pid ORDER BY captured_at) AS waits_so_far
    FROM session_samples
)
SELECT instance, captured_at,
       row_number() OVER (PARTITION BY instance, captured_at ORDER BY age_s DESC NULLS LAST, pid)::INT AS place,
       pid, state, age_s, coalesce(wait_type, 'CPU') AS wait_type, waits_so_far
FROM counted
WHERE state != 'idle'
QUALIFY place <= 8
