-- Each counter sample that a rule on rates measures, and whether it meets that rule.
WITH rules (alert_name, severity, metric, threshold, hold) AS (VALUES
    ('DeadlockBurst', 'critical', 'pg_stat_database_deadlocks', 5, 0),
    ('HighCheckpointWarning', 'warning', 'pg_stat_bgwriter_checkpoints_req_total', 0.1, 10),
    ('WALBuffersFull', 'warning', 'pg_stat_bgwriter_buffers_alloc_total', 0.9, 5)
),
counters AS (
    FROM metric_samples WHERE isfinite(sample_value) AND metric = 'pg_stat_database_deadlocks'
    UNION
    FROM host_samples WHERE isfinite(sample_value) AND metric LIKE 'pg_stat_bgwriter%'
),
points AS (
    SELECT *, if(alert_name = 'DeadlockBurst', increase, rate) AS measure,
           measure > threshold::DOUBLE AS meets
    FROM ({{trailing_increases}}) JOIN rules USING (metric)
)
FROM points
