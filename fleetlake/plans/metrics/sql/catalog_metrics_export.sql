WITH lags AS ({{replication_lag_report}}),
samples (instance, ts, metric, labels, sample_value) AS (
    SELECT instance, captured_at, 'pg_autovacuum_activity_' || name,
           printf('schemaname="%s",tablename="%s"', schema_name, relation_name), measure
    FROM ({{all_relations}}), LATERAL (VALUES
        ('n_live_tup', live_rows::DOUBLE),
        ('n_dead_tup', dead_rows),
        ('dead_tup_ratio', coalesce(100 * dead_rows / nullif(live_rows + dead_rows, 0), 0)),
        ('seconds_since_autovacuum', epoch(captured_at - last_autovacuum))) AS measures (name, measure)
    UNION ALL
    SELECT c.instance, captured_at, 'pg_replication_lag_replay_lag_' || unnest(['bytes', 'seconds']),
           printf('replica="%s",state="%s"', member, coalesce(r.state, '')), unnest([replay_lag, r.replay_lag_s])
    FROM instance_catalogs c, unnest(replica_list) AS replicas (r), lags
    WHERE lags.instance = c.instance AND kind = 'replica' AND member = r.replica_name
    UNION ALL
    SELECT instance, captured_at, 'pg_replication_slots_detail_retained_bytes',
           printf('active="%s",slot_name="%s"', status = 'active', member), behind_bytes
    FROM instance_catalogs JOIN lags USING (instance) WHERE kind = 'slot'
)
SELECT * FROM samples WHERE sample_value IS NOT NULL
