WITH migrated AS (
    SELECT instance, copy_of FROM instance_catalogs WHERE copy_of IN (SELECT instance FROM instance_catalogs)
),
counts AS (SELECT instance AS owner, schema_name, relation_name, live_rows FROM ({{all_relations}}))
SELECT instance, schema_name, relation_name, s.live_rows AS source_rows, t.live_rows AS target_rows,
       if(s.live_rows = t.live_rows, 'OK', 'DIFF') AS result
FROM (FROM migrated JOIN counts ON owner = copy_of) AS s
FULL JOIN (FROM migrated JOIN counts ON owner = instance) AS t USING (instance, schema_name, relation_name)
