WITH marked AS (
    SELECT *, created_at > lag(created_at) OVER (PARTITION BY user_id ORDER BY created_at) + INTERVAL 30 MINUTE AS opens
    FROM ({{distinct_events}}) WHERE user_id IS NOT NULL
)
SELECT user_id, min(created_at) AS started_at, max(created_at) AS last_event_at, count(*) AS events,
       count(*) FILTER (is_error) AS errors, last_event_at >= max(as_of) - INTERVAL 30 MINUTE AS active
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY created_at) AS session_no FROM marked)
GROUP BY user_id, session_no
