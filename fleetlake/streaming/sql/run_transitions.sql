-- The transitions of the points `in_runs`. A later row of `measured` ends a run, and `samples` tell the time.
WITH runs AS (
    SELECT alert_name, severity, hold, instance, metric, labels, active_at,
           min(ts) FILTER (fires) AS fired_at, max(ts) AS last_at
    FROM in_runs
    WHERE meets
    GROUP BY ALL
),
ended AS (
    SELECT runs.*, last_at + INTERVAL 5 MINUTE AS lapse,
           CASE WHEN later.ts <= lapse THEN 'recovered' WHEN lapse < (SELECT max(ts) FROM samples) THEN 'silent' END
               AS reason,
           least(later.ts, lapse) AS ended_at
    FROM runs ASOF LEFT JOIN measured AS later
        ON later.instance = runs.instance AND later.metric = runs.metric AND later.labels = runs.labels
        AND later.ts > runs.last_at
)
SELECT alert_name, instance, labels, active_at, 'pending' AS state, active_at AS changed_at,
       NULL::VARCHAR AS reason, severity
FROM ended WHERE hold > 0
UNION ALL
SELECT alert_name, instance, labels, active_at, 'firing', fired_at, NULL, severity
FROM ended WHERE fired_at IS NOT NULL
UNION ALL
SELECT alert_name, instance, labels, active_at, if(fired_at IS NULL, 'cancelled', 'resolved'), ended_at, reason, severity
FROM ended WHERE reason IS NOT NULL
