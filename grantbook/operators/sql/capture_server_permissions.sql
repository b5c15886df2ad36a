SELECT g.server_name, g.state_desc || ' ' || g.permission_name AS permission_name,
       'SERVER_PERMISSION' AS permission_type_desc, p.name AS login_name
FROM sys_permissions g
JOIN distinct_principals p ON p.server_name = g.server_name AND p.principal_id = g.grantee_principal_id
WHERE g.database_name IS NULL AND p.database_name IS NULL AND p.type IN ('S', 'U', 'G')
  AND NOT regexp_full_match(lower(p.name), 'sa|##.*##|nt authority.*|nt service.*', 's')
