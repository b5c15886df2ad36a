SELECT (SELECT * FROM highest_snapshot_id) + row_number() OVER (ORDER BY server_name) AS snapshot_id, server_name,
       '{Server-Permissions}' AS database_name, TIMESTAMP '2024-05-01 02:00:00' AS capture_date,
       (SELECT count(*) FROM capture_server_role_members m WHERE m.server_name = s.server_name) AS n_role_members,
       (SELECT count(*) FROM capture_server_permissions p WHERE p.server_name = s.server_name) AS n_permissions
FROM (SELECT server_name FROM sys_databases UNION SELECT server_name FROM sys_principals) s
