WITH indexes AS (SELECT instance, schema_name, relation_name, unnest(index_list) AS i FROM ({{all_relations}}))
SELECT instance, schema_name, relation_name, a.i.index_name AS index_name, a.i.scans = 0 AS unused,
       min(b.i.index_name) FILTER (
           len(a.i.key_columns) > 0 AND a.i.key_columns = b.i.key_columns AND b.i.index_name < a.i.index_name
       ) AS duplicate_of,
       a.i.index_bytes AS index_bytes
FROM indexes a JOIN indexes b USING (instance, schema_name, relation_name)
GROUP BY instance, schema_name, relation_name, a.i
HAVING unused OR duplicate_of IS NOT NULL
