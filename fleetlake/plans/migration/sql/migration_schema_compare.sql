WITH columns AS (
    SELECT instance, r.schema_name, r.relation_name, c.column_name, c.data_type, c.is_nullable, true AS present
    FROM instance_catalogs, unnest(relation_list) AS relations (r), unnest(r.column_list) AS listed (c)
),
pairs AS (SELECT instance, copy_of FROM instance_catalogs WHERE copy_of IN (SELECT instance FROM instance_catalogs))
SELECT instance, schema_name, relation_name, column_name,
       CASE WHEN t.present IS NULL THEN 'only_source' WHEN s.present IS NULL THEN 'only_target'
            WHEN s.data_type IS DISTINCT FROM t.data_type THEN 'type'
            WHEN s.is_nullable != t.is_nullable THEN 'nullability' END AS difference,
       s.data_type AS source_type, t.data_type AS target_type,
       s.is_nullable AS source_nullable, t.is_nullable AS target_nullable
FROM (SELECT p.instance, c.* EXCLUDE (instance) FROM pairs p JOIN columns c ON c.instance = p.copy_of) s
FULL JOIN (SELECT * FROM columns SEMI JOIN pairs USING (instance)) t
    USING (instance, schema_name, relation_name, column_name)
WHERE difference IS NOT NULL
