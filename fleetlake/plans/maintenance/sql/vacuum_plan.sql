WITH checked AS (
    SELECT instance, schema_name, relation_name, dead_rows,
           100 * dead_rows / nullif(live_rows + dead_rows, 0) AS dead_pct,
           dead_rows > 100 AND 10000 * dead_rows >= 1995 * (live_rows + dead_rows) AS bloated,
           epoch(captured_at - coalesce(last_autovacuum, last_vacuum)) / 3600 AS idle_hours,
           coalesce(idle_hours > 24, true) AS stale
    FROM ({{all_relations}})
)
SELECT *, row_number() OVER (
              PARTITION BY instance ORDER BY bloated DESC, dead_rows DESC, schema_name, relation_name)::INT AS place
FROM checked
WHERE bloated OR stale
