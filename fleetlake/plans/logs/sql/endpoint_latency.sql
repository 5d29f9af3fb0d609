SELECT endpoint, count(*) AS requests, avg(response_ms) AS avg_ms, quantile_cont(response_ms, 0.5) AS p50_ms,
       quantile_cont(response_ms, 0.95) AS p95_ms, quantile_cont(response_ms, 0.99) AS p99_ms,
       count(*) FILTER (cache_hit) AS cache_hits, 100 * cache_hits / requests AS cache_hit_pct
FROM app_logs
WHERE endpoint IS NOT NULL AND response_ms IS NOT NULL
GROUP BY endpoint
