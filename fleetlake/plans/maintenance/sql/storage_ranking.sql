SELECT instance,
       row_number() OVER (PARTITION BY instance ORDER BY total_bytes DESC, schema_name, relation_name)::INT AS place,
       schema_name, relation_name, total_bytes, index_bytes,
       sum(total_bytes) OVER (PARTITION BY instance, schema_name)::BIGINT AS schema_bytes,
       ({{size_as_text}}) AS size_text,
       100 * index_scans / (index_scans + seq_scans + 1) AS index_scan_pct,
       coalesce(100 * blks_hit / nullif(blks_hit + blks_read, 0), 100) AS cache_hit_pct
FROM ({{sized_relations}})
QUALIFY place <= 20
