SELECT *, row_number() OVER (PARTITION BY instance ORDER BY samples DESC, pid, wait_type, wait_event)::INT AS place
FROM (
    SELECT instance, pid, coalesce(wait_type, '-') AS wait_type, wait_event, count(*) AS samples,
           min(captured_at) AS first_seen, max(captured_at) AS last_seen
    FROM session_samples WHERE wait_event IS NOT NULL GROUP BY 1, 2, 3, 4
)
QUALIFY place <= 20
