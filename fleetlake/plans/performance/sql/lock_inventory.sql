SELECT instance,
       CASE WHEN relation_name IS NULL THEN lock_type WHEN lock_type = 'tuple' THEN relation_name || ':fila'
            ELSE relation_name END AS object_name,
       lock_mode,
       list_position(['AccessShareLock', 'RowShareLock', 'RowExclusiveLock', 'ShareUpdateExclusiveLock', 'ShareLock',
                      'ShareRowExclusiveLock', 'ExclusiveLock', 'AccessExclusiveLock'], lock_mode) AS strength,
       count(*) AS lock_count, count(*) FILTER (NOT is_granted) AS waiting, max(age_s) AS max_age_s
FROM ({{session_locks}}) SEMI JOIN ({{current_sessions}}) USING (instance, captured_at)
GROUP BY ALL
