WITH costliest AS (
    SELECT * FROM ({{current_statements}}) WHERE is_workload AND calls > 5
    QUALIFY row_number() OVER (PARTITION BY instance ORDER BY total_ms DESC, snapshot_id) <= 10
)
SELECT snapshot_id, coalesce(s.wait_type, '-') AS wait_type, coalesce(s.wait_event, '-') AS wait_event,
       c.instance, c.queryid, calls, total_ms, coalesce(sum(ticks), 0)::BIGINT AS ticks
FROM costliest c
LEFT JOIN session_samples s ON s.instance = c.instance AND s.queryid = c.queryid AND s.wait_event IS NOT NULL
GROUP BY ALL
