WITH RECURSIVE roles AS (SELECT * FROM ({{all_roles}}) WHERE NOT starts_with(role_name, 'pg_')),
paths AS (
    SELECT instance, [role_name] AS names FROM roles WHERE coalesce(len(member_of), 0) = 0
    UNION ALL
    SELECT instance, list_append(names, role_name)
    FROM paths JOIN roles USING (instance)
    WHERE list_contains(member_of, names[-1]) AND NOT list_contains(names, role_name)
)
SELECT instance, array_to_string(names, '>') AS chain, names[-1] AS role_name, names[-2] AS parent_name,
       (len(names) - 1)::INT AS depth
FROM paths
