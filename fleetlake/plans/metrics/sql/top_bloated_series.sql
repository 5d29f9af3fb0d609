WITH shown AS (
    SELECT date_trunc('minute', ts) + to_minutes(later) AS eval_at, instance, labels,
           arg_max(if(dead + live > 0, 100 * dead / (dead + live), 0), ts) AS dead_pct
    FROM ({{table_points}}), range(6) AS minutes (later)
    WHERE dead IS NOT NULL AND live IS NOT NULL AND ts > eval_at - INTERVAL 5 MINUTE AND ts <= eval_at
    GROUP BY ALL
)
SELECT eval_at, row_number() OVER (PARTITION BY eval_at ORDER BY dead_pct DESC, instance, labels)::INT AS place,
       instance, labels, dead_pct
FROM shown
QUALIFY place <= 10
