WITH windows AS (
    SELECT *, date_trunc('minute', ts) + to_minutes(later) AS eval_at,
           lag(sample_value) OVER (PARTITION BY instance, metric, labels, eval_at ORDER BY ts) AS previous
    FROM ({{finite_samples}}), range(6) AS minutes (later)
    WHERE ts > eval_at - INTERVAL 5 MINUTE AND ts <= eval_at
      AND metric IN ('pg_stat_database_xact_commit', 'pg_stat_database_blks_hit', 'pg_stat_database_blks_read',
                     'pg_stat_database_deadlocks')
)
SELECT instance, metric, labels, eval_at, count(*) AS samples,
       sum(if(sample_value < previous, sample_value, sample_value - previous)) AS increase,
       increase / epoch(max(ts) - min(ts)) AS rate
FROM windows
GROUP BY instance, metric, labels, eval_at
HAVING samples >= 2
