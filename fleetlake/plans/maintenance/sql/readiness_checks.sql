WITH load AS (
    SELECT instance, count(*) FILTER (state != 'idle') AS busy,
           sum(len([l FOR l IN lock_list IF NOT l.is_granted])) FILTER (age_s > 30) AS lock_waits,
           count(*) FILTER (starts_with(query_text, 'autovacuum:')) AS workers,
           count(*) FILTER (state != 'idle' AND xact_start < captured_at - INTERVAL 5 MINUTE) AS long_transactions
    FROM ({{current_sessions}}) GROUP BY instance
),
limits AS (
    SELECT instance, max(s.setting::DOUBLE) FILTER (s.setting_name = 'max_connections') AS max_connections,
           max(s.setting::DOUBLE) FILTER (s.setting_name = 'autovacuum_max_workers') AS max_workers
    FROM instance_catalogs, unnest(setting_list) AS settings (s)
    WHERE regexp_full_match(s.setting, '0*[1-9]\d*')
    GROUP BY instance
),
measured AS (
    SELECT instance, check_name, max_workers, CASE check_name
        WHEN 'connections' THEN floor(100 * coalesce(busy, 0) / max_connections + 0.5)
        WHEN 'lock_waits' THEN coalesce(lock_waits, 0)
        WHEN 'autovacuum' THEN if(max_workers IS NULL, NULL, coalesce(workers, 0))
        WHEN 'long_transactions' THEN coalesce(long_transactions, 0)
        WHEN 'archiver' THEN archive_failures
        WHEN 'wraparound' THEN xid_age
        WHEN 'inactive_slots' THEN coalesce(len([s FOR s IN slot_list IF NOT s.is_active]), 0)
        ELSE coalesce(len([r FOR r IN replica_list IF r.state = 'streaming']), 0) END::BIGINT AS measure
    FROM instance_catalogs LEFT JOIN load USING (instance) LEFT JOIN limits USING (instance),
         unnest(['connections', 'lock_waits', 'autovacuum', 'long_transactions', 'archiver', 'wraparound',
                 'inactive_slots', 'streaming_replicas']) AS checks (check_name)
)
SELECT instance, check_name, measure, CASE
    WHEN measure IS NULL THEN 'WARN'
    WHEN check_name = 'connections' THEN if(measure < 85, 'PASS', if(measure < 95, 'WARN', 'FAIL'))
    WHEN check_name = 'wraparound' THEN if(measure < 1000000000, 'PASS', if(measure < 1500000000, 'WARN', 'FAIL'))
    WHEN check_name = 'autovacuum' THEN if(measure < max_workers, 'PASS', 'WARN')
    WHEN check_name = 'streaming_replicas' THEN if(measure < 2, 'WARN', 'PASS')
    WHEN measure = 0 THEN 'PASS'
    WHEN check_name IN ('lock_waits', 'inactive_slots') THEN 'WARN' ELSE 'FAIL' END AS result
FROM measured
