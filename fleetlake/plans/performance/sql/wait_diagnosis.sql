SELECT instance, sum(own)::BIGINT AS ticks,
       coalesce(100 * sum(own) FILTER (category = 'I/O') / nullif(ticks, 0), 0) AS io_pct,
       coalesce(100 * sum(own) FILTER (category = 'Lock') / nullif(ticks, 0), 0) AS lock_pct,
       coalesce(100 * sum(own) FILTER (category = 'CPU') / nullif(ticks, 0), 0) AS cpu_pct,
       first(category ORDER BY own DESC, category) AS dominant,
       CASE WHEN io_pct > 30 THEN 'CRITICO' WHEN io_pct > 10 THEN 'ATENCION' ELSE 'OK' END AS io_verdict,
       lock_pct > 20 AS lock_contended
FROM ({{ticks_by_category}})
GROUP BY instance
