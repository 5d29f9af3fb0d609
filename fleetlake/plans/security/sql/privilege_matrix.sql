SELECT instance, grantee, schema_name, relation_name,
       string_agg(DISTINCT privilege, ', ' ORDER BY privilege) AS privilege_list, grantee = 'PUBLIC' AS is_public,
       bool_or(grantee = 'PUBLIC') OVER (PARTITION BY instance) AS instance_exposed
FROM (SELECT instance, g.* FROM (SELECT instance, unnest(grant_list) AS g FROM instance_catalogs))
WHERE schema_name IN ('raw', 'marts') AND grantee != 'dbadmin' AND relation_name IS NOT NULL AND privilege IS NOT NULL
GROUP BY instance, grantee, schema_name, relation_name
