WITH captures AS (
    SELECT instance, captured_at, queryid, sum(calls)::BIGINT AS n, if(n = 0, 0, sum(total_ms) / n) AS mean
    FROM statement_stats
    WHERE queryid IS NOT NULL AND NOT contains(lower(coalesce(query_text, '')), 'pg_stat_statements')
    GROUP BY instance, captured_at, queryid
),
compared AS (
    SELECT instance, captured_at, queryid, lag(captured_at) OVER past AS baseline_at, n - lag(n) OVER past AS new_calls,
           mean - lag(mean) OVER past AS delta_ms, 100 * delta_ms / nullif(lag(mean) OVER past, 0) AS change_pct
    FROM captures
    WINDOW past AS (PARTITION BY instance, queryid ORDER BY captured_at)
)
SELECT instance,
       row_number() OVER (PARTITION BY instance ORDER BY abs(change_pct) DESC NULLS LAST, queryid)::INT AS place,
       queryid, baseline_at, new_calls, delta_ms, change_pct
FROM compared SEMI JOIN ({{current_statements}}) USING (instance, captured_at)
WHERE new_calls > 0 AND abs(delta_ms) > 20
QUALIFY place <= 15
