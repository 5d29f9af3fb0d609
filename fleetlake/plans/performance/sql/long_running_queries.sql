SELECT instance, pid, query_start, count(*) OVER execution AS sightings, captured_at AS last_seen,
       epoch(captured_at - query_start) AS duration_s, user_name, wait_type, left(query_text, 200) AS query_preview
FROM session_samples
WHERE state = 'active' AND query_start < captured_at - INTERVAL 5 MINUTE
WINDOW execution AS (PARTITION BY instance, pid, query_start)
QUALIFY captured_at = max(captured_at) OVER execution
