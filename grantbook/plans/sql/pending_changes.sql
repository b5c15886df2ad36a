WITH mapped AS (
    SELECT * FROM task_principals WHERE request_type = 'apply'
), scripted AS (
    SELECT request_id, 'login' AS kind, m.login_name AS principal
    FROM mapped m JOIN snapshot_users u ON u.snapshot_id = m.snapshot_id AND lower(rtrim(user_name, ' ')) = original_key
    WHERE create_logins AND NOT is_role
    UNION ALL BY NAME
    SELECT request_id, 'user' AS kind, new_user AS principal FROM mapped WHERE NOT is_role
    UNION ALL BY NAME
    SELECT request_id, 'role' AS kind, role_name AS principal, role_type
    FROM mapped m JOIN snapshot_roles r ON r.snapshot_id = m.snapshot_id AND role_name = original_user
    WHERE is_role AND (role_type = 'R' OR (role_type = 'A' AND user_key IS NULL))
    UNION ALL BY NAME
    SELECT request_id, 'membership' AS kind, new_user AS principal, role_name
    FROM mapped m
    JOIN snapshot_memberships e ON e.snapshot_id = m.snapshot_id AND lower(rtrim(user_name, ' ')) = original_key
    UNION ALL BY NAME
    SELECT request_id, lower(replace(class_desc, '_OR_COLUMN', '')) AS kind, new_user AS principal, state_desc,
           permission_name, if(kind = 'database', NULL, schema_name) AS schema_name,
           if(kind = 'object', object_name, NULL) AS object_name, if(kind = 'object', column_name, NULL) AS column_name
    FROM mapped m
    JOIN snapshot_permissions p ON p.snapshot_id = m.snapshot_id AND lower(rtrim(user_name, ' ')) = original_key
    WHERE class_desc = 'DATABASE' OR (class_desc = 'SCHEMA' AND p.schema_name IS NOT NULL)
       OR (class_desc = 'OBJECT_OR_COLUMN' AND p.schema_name IS NOT NULL AND p.object_name IS NOT NULL)
), wanted AS (
    SELECT s.*, server_name, database_name FROM scripted s JOIN plan_tasks USING (request_id)
), live AS (
    SELECT * FROM live_access
    UNION ALL BY NAME
    SELECT server_name, database_name, if(database_name IS NULL, 'login', 'user') AS kind, name AS user_name
    FROM sys_principals
    UNION ALL BY NAME
    SELECT server_name, database_name, 'role' AS kind, name AS user_name, type AS role_type FROM sys_principals
)
SELECT DISTINCT request_id, server_name, database_name, kind, principal, role_name, state_desc, permission_name,
       schema_name, object_name, column_name
FROM wanted w
ANTI JOIN live l
  ON l.server_name = w.server_name AND l.kind = w.kind
 AND [lower(rtrim(text, ' ')) FOR text IN [l.database_name, l.user_name, l.role_type, l.role_name, l.state_desc,
                                           l.permission_name, l.schema_name, l.object_name, l.column_name]]
     IS NOT DISTINCT FROM
     [lower(rtrim(text, ' ')) FOR text IN [if(w.kind = 'login', NULL, w.database_name), w.principal, w.role_type,
                                           w.role_name, w.state_desc, w.permission_name, w.schema_name,
                                           w.object_name, w.column_name]]
