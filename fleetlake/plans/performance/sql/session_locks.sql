SELECT instance, captured_at, user_name, epoch(captured_at - query_start) AS age_s,
       l.lock_type, l.relation_name, l.lock_mode, l.is_granted
FROM session_samples, unnest(lock_list) AS locks (l)
WHERE l IS NOT NULL
