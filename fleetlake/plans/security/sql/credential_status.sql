SELECT instance, role_name,
       CASE WHEN hash_prefix IS NULL THEN 'none' WHEN hash_prefix LIKE 'md5%' THEN 'md5'
            WHEN hash_prefix LIKE 'SCRAM-SHA%' THEN 'scram' ELSE 'other' END AS hash_type,
       CASE WHEN valid_until IS NULL THEN 'never' WHEN valid_until < captured_at THEN 'expired'
            WHEN valid_until < captured_at + INTERVAL 30 DAY THEN 'soon' ELSE 'valid' END AS expiry,
       [substr(e, len('search_path=') + 1) FOR e IN config IF starts_with(e, 'search_path=')][1] AS search_path,
       coalesce(array_to_string([e FOR e IN config IF regexp_matches(e, 'timeout|parallel')], ' | '), '') AS limits
FROM ({{all_roles}})
WHERE can_login
