-- The samples under each built-in rule, with the run that each belongs to.
WITH rules (alert_name, severity, metric, hold) AS (VALUES
    ('Down', 'critical', 'pg_up', 1),
    ('ExporterDown', 'critical', 'up', 2),
    ('ReplicationLagCritical', 'critical', 'pg_replication_lag', 2),
    ('ReplicationLagHigh', 'warning', 'pg_replication_lag', 5),
    ('SlotInactive', 'warning', 'pg_replication_slots_active', 5),
    ('Restarted', 'warning', 'pg_postmaster_start_time_seconds', 0),
    ('LongRunningQuery', 'warning', 'pg_stat_activity_max_tx_duration', 2),
    ('LocksWaiting', 'warning', 'pg_locks_count', 5)
),
points AS (
    SELECT *, CASE alert_name
        WHEN 'ReplicationLagCritical' THEN sample_value > 900
        WHEN 'ReplicationLagHigh' THEN sample_value > 300
        WHEN 'Restarted' THEN epoch(ts) - sample_value < 60
        WHEN 'LongRunningQuery' THEN sample_value > 300 AND list_contains(string_split(labels, ','), 'state="active"')
        WHEN 'LocksWaiting' THEN sample_value > 5
            AND list_has_all(string_split(labels, ','), ['granted="false"', 'mode="ExclusiveLock"'])
        ELSE sample_value = 0 END AS meets
    FROM ({{finite_samples}}) JOIN rules USING (metric)
)
SELECT * FROM ({{points_in_runs}})
