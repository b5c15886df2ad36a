SELECT g.*, p.name AS user_name
FROM sys_permissions g
JOIN distinct_principals p
  ON p.server_name = g.server_name AND p.database_name = g.database_name AND p.principal_id = g.grantee_principal_id
