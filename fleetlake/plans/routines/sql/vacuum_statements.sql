SELECT instance, schema_name, relation_name, dead_rows,
       (2000 * dead_rows + live_rows + dead_rows) // (2 * (live_rows + dead_rows)) / 10 AS dead_pct,
       printf('VACUUM ANALYZE "%s"."%s"', replace(schema_name, '"', '""'), replace(relation_name, '"', '""')) AS statement
FROM ({{all_relations}})
WHERE dead_rows > 100 AND dead_pct >= 20
