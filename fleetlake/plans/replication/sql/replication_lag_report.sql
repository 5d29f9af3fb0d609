WITH members AS (
    SELECT instance, 'replica' AS kind, r.replica_name AS member,
           [wal_lsn, r.sent_lsn, r.write_lsn, r.flush_lsn, r.replay_lsn] AS texts,
           CASE WHEN r.replay_lag_s IS NULL THEN 'no_data' WHEN r.replay_lag_s < 5 THEN 'ok'
                WHEN r.replay_lag_s < 30 THEN 'warning' ELSE 'critical' END AS status
    FROM instance_catalogs, unnest(replica_list) AS replicas (r)
    UNION ALL
    SELECT instance, 'slot', s.slot_name, [wal_lsn, NULL, NULL, NULL, s.restart_lsn],
           if(s.is_active, 'active', 'inactive')
    FROM instance_catalogs, unnest(slot_list) AS slots (s)
),
positions AS (
    SELECT *, [CASE WHEN regexp_full_match(t, '[0-9a-fA-F]{1,7}/[0-9a-fA-F]{1,8}')
                    THEN ('0x' || split_part(t, '/', 1))::BIGINT * 4294967296
                       + ('0x' || split_part(t, '/', 2))::BIGINT END
               FOR t IN texts] AS p
    FROM members
)
SELECT instance, kind, member, p[1] - p[2] AS sent_lag, p[2] - p[3] AS write_lag, p[3] - p[4] AS flush_lag,
       p[4] - p[5] AS replay_lag, p[1] - p[5] AS behind_bytes, status
FROM positions
