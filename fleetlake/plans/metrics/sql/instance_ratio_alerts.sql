WITH scrapes AS (
    SELECT instance, ts,
           sum(sample_value) FILTER (metric = 'pg_stat_activity_count') AS used,
           sum(sample_value) FILTER (metric = 'pg_settings_max_connections') AS allowed,
           sum(sample_value) FILTER (metric = 'pg_stat_database_blks_hit') AS hits,
           sum(sample_value) FILTER (metric = 'pg_stat_database_blks_read') AS misses
    FROM ({{finite_samples}}) GROUP BY ALL
),
points AS (
    SELECT *, '' AS labels,
           if(above IS NULL, 100 * hits / nullif(hits + misses, 0), 100 * used / nullif(allowed, 0)) AS measure,
           coalesce(measure > above, measure < 90) AS meets
    FROM scrapes, (VALUES ('TooManyConnections', 'warning', 80, 5), ('ConnectionsExhausted', 'critical', 95, 2),
                          ('LowCacheHitRatio', 'warning', NULL, 10)) AS rules (alert_name, severity, above, hold)
    WHERE measure IS NOT NULL
)
SELECT alert_name, instance, active_at, min(ts) AS fired_at, max(ts) AS last_at, arg_min(measure, ts) AS fired_value,
       severity
FROM ({{points_in_runs}})
WHERE fires
GROUP BY ALL
