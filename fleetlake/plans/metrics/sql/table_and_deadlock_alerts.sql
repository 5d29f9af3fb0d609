WITH statistics AS ({{table_points}}),
counters AS (
    SELECT *, lag(ts) OVER series AS previous_ts, lag(sample_value) OVER series AS previous
    FROM ({{finite_samples}}) WHERE metric = 'pg_stat_database_deadlocks'
    WINDOW series AS (PARTITION BY instance, labels ORDER BY ts)
),
points (alert_name, severity, hold, instance, labels, ts, meets) AS (
    SELECT 'TableBloatHigh', '', 30, instance, labels, ts, 100 * dead > 20 * (live + dead + 1)
    FROM statistics WHERE dead IS NOT NULL AND live IS NOT NULL
    UNION ALL
    SELECT 'AutovacuumNotRunning', '', 60, instance, labels, ts, dead > 10000 AND epoch(ts) - vacuumed > 86400
    FROM statistics WHERE dead IS NOT NULL AND vacuumed IS NOT NULL
    UNION ALL
    SELECT 'Deadlocks', '', 1, instance, labels, ts, EXISTS (
        SELECT 1 FROM counters c
        WHERE c.instance = p.instance AND c.labels = p.labels AND c.ts <= p.ts
            AND c.previous_ts > p.ts - INTERVAL 5 MINUTE
          AND (c.sample_value > c.previous OR c.sample_value < c.previous AND c.sample_value > 0))
    FROM counters p
)
SELECT alert_name, instance, labels, active_at, min(ts) AS fired_at, max(ts) AS last_at
FROM ({{points_in_runs}})
WHERE fires
GROUP BY ALL
