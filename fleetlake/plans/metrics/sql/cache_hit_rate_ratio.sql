WITH rates AS (SELECT * FROM ({{counter_rates_stream}}) WHERE minute(eval_at) % 5 = 0)
SELECT instance, labels, eval_at, hits.rate AS hit_rate, reads.rate AS read_rate,
       100 * hit_rate / (hit_rate + read_rate + 0.0001) AS hit_pct
FROM rates hits JOIN rates reads USING (instance, labels, eval_at)
WHERE hits.metric = 'pg_stat_database_blks_hit' AND reads.metric = 'pg_stat_database_blks_read'
