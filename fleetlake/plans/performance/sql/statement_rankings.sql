WITH scored AS (
    SELECT *, CASE
        WHEN ranking = 'total_time' AND calls > 0 AND NOT contains(lower(query_text), 'pg_wait_sampling') THEN total_ms
        WHEN ranking = 'mean_time' AND calls >= 10 THEN mean_ms
        WHEN ranking = 'disk_reads' AND blks_read > 0 THEN blks_read
        WHEN ranking = 'temp_mb' AND temp_blks > 0 THEN temp_blks / 128
        WHEN ranking = 'frequency' AND calls > 10 THEN calls
        WHEN ranking = 'wal_mb' AND wal_bytes > 0 THEN wal_bytes / 1048576
        WHEN ranking = 'cache_hit' AND blks_hit + blks_read > 500
            THEN 100 * blks_hit / (blks_hit + blks_read) END AS score
    FROM ({{current_statements}}),
         unnest(['total_time', 'mean_time', 'disk_reads', 'temp_mb', 'frequency', 'wal_mb', 'cache_hit']) AS r (ranking)
    WHERE is_workload AND score IS NOT NULL
)
SELECT instance, ranking,
       row_number() OVER (list ORDER BY if(ranking = 'cache_hit', score, -score), snapshot_id)::INT AS place,
       snapshot_id, calls, score, 100 * total_ms / nullif(sum(total_ms) OVER list, 0) AS time_pct,
       CASE WHEN mean_ms > 1000 THEN 'CRITICO' WHEN mean_ms > 100 THEN 'ATENCION' ELSE 'OK' END AS tier,
       stddev_ms > mean_ms AS unstable
FROM scored
WINDOW list AS (PARTITION BY instance, ranking)
QUALIFY place <= if(ranking = 'cache_hit', 15, 10)
