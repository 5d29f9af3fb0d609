SELECT instance, captured_at, r.* FROM (SELECT instance, captured_at, unnest(role_list) AS r FROM instance_catalogs)
