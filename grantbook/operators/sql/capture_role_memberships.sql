SELECT e.server_name, e.database_name, r.name AS role_name, m.name AS user_name
FROM (SELECT DISTINCT * FROM sys_role_members) e
JOIN distinct_principals r
  ON r.server_name = e.server_name AND r.database_name = e.database_name AND r.principal_id = e.role_principal_id
JOIN distinct_principals m
  ON m.server_name = e.server_name AND m.database_name = e.database_name AND m.principal_id = e.member_principal_id
