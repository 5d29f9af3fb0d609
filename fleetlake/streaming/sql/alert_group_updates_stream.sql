WITH RECURSIVE alerts AS MATERIALIZED (
    SELECT instance, alert_name, labels, active_at,
           min(changed_at) FILTER (state = 'firing') AS since,
           coalesce(min(changed_at) FILTER (state = 'resolved'), TIMESTAMP 'infinity') AS until
    FROM ({{alert_transitions_stream}})
    GROUP BY ALL HAVING since IS NOT NULL
),
newest AS MATERIALIZED (SELECT max(ts) AS ts FROM ({{finite_samples}})),
-- Each group starts from a check at the beginning of time that found nothing.
checks AS (
    SELECT DISTINCT instance, alert_name, TIMESTAMP '-infinity' AS sent_at,
           []::VARCHAR[] AS earlier, []::VARCHAR[] AS present
    FROM alerts
    UNION ALL
    SELECT instance, alert_name, due, present, coalesce(list(labels) FILTER (since <= due AND due < until), [])
    FROM (
        SELECT instance, alert_name, present,
               if(len(present) > 0, sent_at + INTERVAL 5 MINUTE,
                  min(since) FILTER (since > sent_at) + INTERVAL 30 SECOND) AS due
        FROM checks JOIN alerts USING (instance, alert_name)
        GROUP BY instance, alert_name, present, sent_at
    ) JOIN alerts USING (instance, alert_name)
    WHERE due < (SELECT ts FROM newest)
    GROUP BY instance, alert_name, due, present
)
SELECT instance, alert_name, sent_at,
       CASE WHEN len(earlier) = 0 THEN 'new' WHEN len(present) = 0 THEN 'resolved' ELSE 'changed' END AS reason,
       len(present) AS firing,
       len(present) - len(list_intersect(present, earlier)) AS added,
       len(earlier) - len(list_intersect(present, earlier)) AS removed
FROM checks
WHERE added > 0 OR removed > 0
