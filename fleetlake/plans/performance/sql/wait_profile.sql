WITH waits AS (
    SELECT instance, wait_type, wait_event, sum(own)::BIGINT AS ticks, count(*) AS sessions,
           first(pid ORDER BY own DESC, pid) AS top_pid
    FROM (
        SELECT instance, coalesce(wait_type, 'CPU') AS wait_type, coalesce(wait_event, '-') AS wait_event, pid,
               sum(ticks) AS own
        FROM session_samples GROUP BY 1, 2, 3, 4
    )
    GROUP BY ALL
)
SELECT *, 100 * ticks / nullif(sum(ticks) OVER (PARTITION BY instance), 0) AS pct
FROM waits
QUALIFY row_number() OVER (PARTITION BY instance ORDER BY ticks DESC, wait_type, wait_event) <= 25
