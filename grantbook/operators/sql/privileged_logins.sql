WITH starts AS (
    SELECT *, NULL AS database_name, principal_id AS start_id FROM live_logins
    UNION ALL
    SELECT l.*, u.database_name, u.principal_id
    FROM live_logins l JOIN sys_principals u USING (server_name, sid)
    WHERE u.database_name IS NOT NULL
), privileges AS (
    SELECT e.server_name, e.database_name, member_principal_id AS holder, r.name AS privilege, 1 AS steps
    FROM sys_role_members e
    JOIN sys_principals r ON r.server_name = e.server_name AND r.database_name IS NOT DISTINCT FROM e.database_name
                         AND r.principal_id = e.role_principal_id
    WHERE if(e.database_name IS NULL, r.name IN ('sysadmin', 'securityadmin'), r.name = 'db_owner')
    UNION ALL
    SELECT server_name, database_name, grantee_principal_id, permission_name, 0
    FROM sys_permissions
    WHERE state IN ('G', 'W')
      AND [class_desc, permission_name]
          = if(database_name IS NULL, ['SERVER', 'CONTROL SERVER'], ['DATABASE', 'CONTROL'])
)
SELECT s.server_name, s.principal_id, login_name, is_disabled, s.database_name, privilege,
       min(depth + steps)::INTEGER AS depth
FROM starts s
JOIN live_role_paths w ON w.server_name = s.server_name AND w.database_name IS NOT DISTINCT FROM s.database_name
                      AND w.principal_id = s.start_id
JOIN privileges p ON p.server_name = s.server_name AND p.database_name IS NOT DISTINCT FROM s.database_name
                 AND p.holder = w.reached
GROUP BY ALL
