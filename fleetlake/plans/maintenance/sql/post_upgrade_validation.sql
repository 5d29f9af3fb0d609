WITH measured AS (
    SELECT instance,
           coalesce(len([r FOR r IN replica_list IF r.state = 'streaming']), 0)::DOUBLE AS streaming_replicas,
           coalesce(round(list_max([r.replay_lag_s FOR r IN replica_list IF isfinite(r.replay_lag_s)])), 0)
               AS replication_lag,
           (SELECT count(DISTINCT extension_name) FROM extension_versions AS e
            WHERE e.instance = c.instance AND installed_version != default_version)::DOUBLE AS extensions,
           coalesce(floor(1000 * list_sum([r.blks_hit FOR r IN relation_list])
                          / nullif(list_sum([r.blks_hit::HUGEINT + r.blks_read FOR r IN relation_list]), 0) + 0.5) / 10,
                    100) AS cache_hit,
           (SELECT count(*) FROM ({{current_sessions}}) AS s
            WHERE s.instance = c.instance AND state != 'idle'
              AND xact_start < s.captured_at - INTERVAL 5 MINUTE)::DOUBLE AS long_transactions
    FROM instance_catalogs AS c
),
checks AS (
    SELECT *, CASE WHEN check_name = 'streaming_replicas' AND measure < 2 THEN 'FAIL'
                   WHEN check_name = 'replication_lag' AND measure > 30 THEN 'FAIL'
                   WHEN check_name = 'replication_lag' AND measure > 10 THEN 'WARN'
                   WHEN check_name = 'cache_hit' AND measure < 90 THEN 'WARN'
                   WHEN check_name IN ('extensions', 'long_transactions') AND measure > 0 THEN 'WARN'
                   ELSE 'PASS' END AS result
    FROM (UNPIVOT measured ON COLUMNS(* EXCLUDE instance) INTO NAME check_name VALUE measure)
)
SELECT *, if(bool_or(result = 'FAIL') OVER (PARTITION BY instance), 'FAILED', 'PASSED') AS verdict FROM checks
