SELECT instance, control, category, if(passes, 'PASS', otherwise) AS result
FROM (SELECT *, map_from_entries(setting_list) AS s FROM instance_catalogs),
LATERAL (VALUES
    ('password_encryption', 'authentication', 'FAIL', s['password_encryption'] = 'scram-sha-256'),
    ('no_md5', 'authentication', 'WARN', coalesce(len([r FOR r IN role_list IF r.hash_prefix LIKE 'md5%']), 0) = 0),
    ('ssl', 'authentication', 'FAIL', s['ssl'] = 'on'),
    ('tls_version', 'authentication', 'FAIL', s['ssl_min_protocol_version'] IN ('TLSv1.2', 'TLSv1.3')),
    ('idle_timeout', 'authentication', 'WARN',
        regexp_full_match(s['idle_in_transaction_session_timeout'], '\d*[1-9]\d*')),
    ('audit_installed', 'audit', 'FAIL', list_contains(extension_list, 'pgaudit')),
    ('audit_scope', 'audit', 'WARN', contains(s['pgaudit.log'], 'write') AND contains(s['pgaudit.log'], 'ddl')),
    ('audit_parameters', 'audit', 'WARN', s['pgaudit.log_parameter'] = 'on'),
    ('log_connections', 'audit', 'WARN', s['log_connections'] = 'on')
) AS controls (control, category, otherwise, passes)
