SELECT instance, file_path, line_no, coalesce(nullif(f[1], ''), '?') AS node,
       coalesce(nullif(f[2], ''), 'unknown') AS event,
       CASE WHEN event IN ('repmgrd_failover_promote', 'standby_promote') THEN 'FAILOVER'
            WHEN event IN ('repmgrd_upstream_reconnect', 'standby_register') THEN 'RECOVERY'
            WHEN event = 'primary_register' THEN 'INIT'
            WHEN event IN ('repmgrd_reload', 'repmgrd_start') THEN 'DAEMON' ELSE 'INFO' END AS event_class,
       if(f[3] = '1', 'OK', 'FAIL') AS status,
       CASE WHEN regexp_full_match(f[4], '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') AND f[4] NOT LIKE '0000%'
            THEN try_strptime(f[4], '%Y-%m-%d %H:%M:%S') END AS event_at,
       coalesce(nullif(array_to_string(f[5:], '|'), ''), 'sin detalle') AS detail
FROM (SELECT DISTINCT *, string_split(line_text, '|') AS f FROM log_lines WHERE job = 'failover')
