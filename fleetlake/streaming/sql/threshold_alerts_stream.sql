SELECT alert_name, instance, labels, active_at, min(ts) AS fired_at, max(ts) AS last_at, severity
FROM ({{ruled_points}})
WHERE fires
GROUP BY ALL
