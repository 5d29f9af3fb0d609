-- The rows of `points` that meet their rule, with the start of their run and whether they fire.
SELECT *, ts >= active_at + to_minutes(hold) AS fires
FROM (
    SELECT *, max(ts) FILTER (continues IS NOT TRUE)
                  OVER (PARTITION BY alert_name, severity, instance, labels ORDER BY ts) AS active_at
    FROM (
        SELECT *, lag(meets) OVER series AND ts <= lag(ts) OVER series + INTERVAL 5 MINUTE AS continues
        FROM points
        WINDOW series AS (PARTITION BY alert_name, severity, instance, labels ORDER BY ts)
    )
)
WHERE meets
