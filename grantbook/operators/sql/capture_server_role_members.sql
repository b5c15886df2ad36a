WITH on_server AS (SELECT * FROM distinct_principals WHERE database_name IS NULL)
SELECT e.server_name, r.name AS permission_name, r.type_desc AS permission_type_desc, m.name AS login_name
FROM (SELECT DISTINCT * FROM sys_role_members WHERE database_name IS NULL AND member_principal_id > 1) e
JOIN on_server r ON r.server_name = e.server_name AND r.principal_id = e.role_principal_id
JOIN on_server m ON m.server_name = e.server_name AND m.principal_id = e.member_principal_id
