WITH points AS ({{rate_points}})
SELECT alert_name, instance, labels, active_at, min(ts) AS fired_at, max(ts) AS last_at,
       arg_min(measure, ts) AS fired_value
FROM ({{points_in_runs}})
WHERE fires
GROUP BY ALL
