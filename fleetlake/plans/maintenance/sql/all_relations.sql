SELECT instance, captured_at, r.* FROM (SELECT instance, captured_at, unnest(relation_list) AS r FROM instance_catalogs)
