WITH samples AS (SELECT DISTINCT * FROM host_samples WHERE isfinite(sample_value)),
counters AS (
    FROM samples WHERE metric = 'node_cpu_seconds_total' AND list_contains(string_split(labels, ','), 'mode="idle"')
),
measured AS (
    SELECT 'HostHighCPU' AS alert_name, instance, '' AS labels, ts, 100 - 100 * avg(rate) AS measure
    FROM ({{trailing_increases}})
    GROUP BY instance, ts
    UNION ALL
    SELECT 'HostLowDiskSpace', instance, labels, ts, 100 * free.sample_value / size.sample_value
    FROM samples AS free JOIN samples AS size USING (instance, labels, ts)
    WHERE free.metric = 'node_filesystem_avail_bytes' AND size.metric = 'node_filesystem_size_bytes'
      AND size.sample_value != 0 AND list_contains(string_split(labels, ','), 'mountpoint="/"')
),
points AS (
    SELECT *, 5 AS hold, 'warning' AS severity,
           if(alert_name = 'HostHighCPU', round(measure, 6) > 85, round(measure, 6) < 15) AS meets
    FROM measured
)
SELECT alert_name, instance, labels, active_at, min(ts) AS fired_at, max(ts) AS last_at,
       arg_min(measure, ts) AS fired_value
FROM ({{points_in_runs}})
WHERE fires
GROUP BY ALL
