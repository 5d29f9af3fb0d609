SELECT instance, captured_at, count(*) AS statements, sum(calls)::BIGINT AS calls, sum(rows_out)::BIGINT AS rows_out,
       sum(temp_blks)::BIGINT AS temp_blks, sum(io_ms) AS io_ms, sum(total_ms) / 60000 AS exec_minutes,
       avg(mean_ms) AS avg_mean_ms, 100 * sum(blks_hit) / nullif(sum(blks_hit + blks_read), 0) AS cache_hit_pct,
       coalesce(sum(wal_bytes), 0) / 1048576 AS wal_mb
FROM statement_stats
WHERE NOT contains(lower(query_text), 'pg_stat_statements')
GROUP BY ALL
