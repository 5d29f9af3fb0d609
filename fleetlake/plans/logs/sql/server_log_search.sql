WITH entries AS ({{server_entries}})
SELECT search_name, instance, file_path, line_no, logged_at, log_level, message
FROM entries, unnest(['errors', 'lock_waits', 'slow', 'connections', 'deadlocks', 'replication']) AS saved (search_name)
WHERE logged_at >= (SELECT max(logged_at) FROM entries) - INTERVAL 30 DAY
  AND CASE search_name WHEN 'errors' THEN log_level IN ('ERROR', 'FATAL', 'PANIC')
                       WHEN 'lock_waits' THEN contains(line_text, 'lock') AND contains(line_text, 'wait')
                       WHEN 'slow' THEN contains(line_text, 'duration:')
                       WHEN 'connections' THEN contains(line_text, 'connection received')
                       WHEN 'deadlocks' THEN contains(line_text, 'deadlock detected')
                       ELSE contains(line_text, 'replication') END
