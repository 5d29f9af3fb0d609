WITH counted AS (
    SELECT instance, public_acl IS NULL AS acl_unknown,
           len([r FOR r IN logins IF r.is_super]) AS superusers,
           len([e FOR e IN public_acl IF e LIKE '=%' AND contains(split_part(e, '/', 1), 'C')]) AS public_creates,
           len([r FOR r IN logins IF r.role_name != 'replicator' AND r.valid_until IS NULL]) AS unexpiring,
           len([r FOR r IN role_list
                IF NOT starts_with(r.role_name, 'pg_')
                    AND contains(array_to_string(r.config, ' '), 'search_path')]) AS pinned,
           len([r FOR r IN logins IF r.conn_limit > 0]) AS limited,
           [t FOR t IN relation_list IF t.schema_name = 'raw' AND t.relation_name = 'pedidos'][1] AS guarded,
           len([f FOR f IN routine_list IF f.is_definer AND f.schema_name IN ('raw', 'marts')
                AND coalesce(len([e FOR e IN f.config IF starts_with(e, 'search_path=')]), 0) = 0]) AS loose_definers
    FROM (SELECT *, [r FOR r IN role_list IF r.can_login AND r.role_name != 'dbadmin'] AS logins FROM instance_catalogs)
)
SELECT instance, control, category, if(passes, 'PASS', otherwise) AS result
FROM counted, LATERAL (VALUES
    ('no_superusers', 'roles', 'FAIL', coalesce(superusers, 0) = 0),
    ('public_create', 'roles', if(acl_unknown, 'WARN', 'FAIL'), public_creates = 0),
    ('expiry', 'roles', 'WARN', coalesce(unexpiring, 0) = 0),
    ('search_path', 'roles', 'WARN', pinned >= 2),
    ('connection_limits', 'roles', 'WARN', limited >= 3),
    ('rls_enabled', 'rls', 'FAIL', guarded.rls_on),
    ('rls_forced', 'rls', 'WARN', guarded.rls_forced),
    ('rls_policies', 'rls', 'WARN', guarded.policy_count >= 3),
    ('definer_path', 'rls', 'WARN', coalesce(loose_definers, 0) = 0)
) AS controls (control, category, otherwise, passes)
