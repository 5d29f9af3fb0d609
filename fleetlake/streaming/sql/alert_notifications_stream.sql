WITH RECURSIVE rules (alert_name, severity, metric, above, hold) AS (VALUES
    ('Down', 'critical', 'pg_up', NULL, 1),
    ('ReplicationLag', 'critical', 'pg_replication_lag', 900, 2),
    ('ReplicationLag', 'warning', 'pg_replication_lag', 300, 5),
    ('SlotInactive', 'warning', 'pg_replication_slots_active', NULL, 5)
),
points AS (
    SELECT *, coalesce(sample_value > above, sample_value = 0) AS meets
    FROM ({{finite_samples}}) JOIN rules USING (metric)
),
firing AS (
    SELECT instance, alert_name, severity, ts, count(*) AS alerts
    FROM ({{points_in_runs}}) WHERE fires
    GROUP BY instance, alert_name, severity, ts
    QUALIFY severity = min(severity) OVER (PARTITION BY instance, alert_name, ts)
),
moments AS MATERIALIZED (
    SELECT *, max(ts) FILTER (continues IS NOT TRUE)
        OVER (PARTITION BY instance, alert_name, severity ORDER BY ts) AS since
    FROM (
        SELECT *, ts <= lag(ts) OVER (PARTITION BY instance, alert_name, severity ORDER BY ts) + INTERVAL 5 MINUTE
            AS continues
        FROM firing
    )
),
sent AS (
    SELECT instance, alert_name, severity, since, ts, alerts FROM moments WHERE ts = since
    UNION ALL
    SELECT instance, alert_name, severity, since, min(m.ts), arg_min(m.alerts, m.ts)
    FROM sent JOIN moments m USING (instance, alert_name, severity, since)
    WHERE m.ts >= sent.ts + if(severity = 'critical', INTERVAL 1 HOUR, INTERVAL 4 HOUR)
    GROUP BY ALL
)
SELECT instance, alert_name, severity, ts + INTERVAL 30 SECOND AS sent_at, if(ts = since, 'new', 'repeat') AS reason,
       alerts
FROM sent
