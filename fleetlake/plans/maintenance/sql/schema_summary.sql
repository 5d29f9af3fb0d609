SELECT *, ({{size_as_text}}) AS size_text
FROM (
    SELECT instance, schema_name, count(*) AS table_count, sum(live_rows)::BIGINT AS live_rows,
           sum(dead_rows)::BIGINT AS dead_rows, sum(total_bytes)::BIGINT AS total_bytes,
           coalesce(100 * sum(blks_hit) / nullif(sum(blks_hit + blks_read), 0), 100) AS cache_hit_pct
    FROM ({{sized_relations}})
    GROUP BY instance, schema_name
)
