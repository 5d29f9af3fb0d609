SELECT instance, captured_at, relation_name, lock_mode, count(*) AS lock_count,
       count(*) FILTER (NOT is_granted) AS waiting, count(*) FILTER (is_granted) AS held,
       coalesce(string_agg(DISTINCT user_name, ', ' ORDER BY user_name), '') AS user_names
FROM ({{session_locks}})
WHERE lock_type = 'relation' AND relation_name IS NOT NULL
GROUP BY ALL
HAVING waiting > 0 OR lock_count > 2
