WITH items (instance, kind, name, value) AS (
    SELECT instance, 'rows', schema_name || '.' || relation_name, live_rows::VARCHAR FROM ({{all_relations}})
    UNION
    SELECT instance, 'index', concat_ws('.', schema_name, relation_name, i.index_name),
           coalesce(array_to_string(i.key_columns, ','), '')
    FROM ({{all_relations}}), unnest(index_list) AS indexes (i)
    UNION
    SELECT instance, 'extension', unnest(extension_list), 'installed' FROM instance_catalogs
    UNION
    SELECT instance, 'setting', s.setting_name, s.setting FROM instance_catalogs, unnest(setting_list) AS settings (s)
),
pairs AS (SELECT instance, copy_of FROM instance_catalogs WHERE copy_of IN (SELECT instance FROM instance_catalogs))
SELECT instance, kind, name,
       CASE WHEN t.name IS NULL THEN 'only_source' WHEN s.name IS NULL THEN 'only_target'
           ELSE 'different' END AS difference,
       s.value AS source_value, t.value AS target_value
FROM (SELECT p.instance, i.* EXCLUDE (instance) FROM pairs p JOIN items i ON i.instance = p.copy_of) s
FULL JOIN (SELECT * FROM items SEMI JOIN pairs USING (instance)) t USING (instance, kind, name)
WHERE (s.name, s.value) IS DISTINCT FROM (t.name, t.value)
