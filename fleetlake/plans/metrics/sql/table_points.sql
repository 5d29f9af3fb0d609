-- The statistics of each table side by side.
SELECT instance, labels, ts,
       max(sample_value) FILTER (metric = 'pg_stat_user_tables_n_dead_tup') AS dead,
       max(sample_value) FILTER (metric = 'pg_stat_user_tables_n_live_tup') AS live,
       max(sample_value) FILTER (metric = 'pg_stat_user_tables_last_autovacuum') AS vacuumed
FROM ({{finite_samples}})
GROUP BY ALL
