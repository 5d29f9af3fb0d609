WITH statements AS (
    SELECT instance, queryid, min(query_text) AS query_text, sum(total_ms) / nullif(sum(calls), 0) AS mean_ms
    FROM ({{current_statements}}) GROUP BY ALL
),
waits AS (
    SELECT instance, queryid, coalesce(wait_type, '-') AS wait_type, wait_event, sum(ticks)::BIGINT AS ticks
    FROM session_samples WHERE wait_event IS NOT NULL GROUP BY 1, 2, 3, 4
)
SELECT *, row_number() OVER (PARTITION BY instance ORDER BY ticks DESC, queryid, wait_type, wait_event)::INT AS place
FROM waits JOIN statements USING (instance, queryid)
QUALIFY place <= 15
