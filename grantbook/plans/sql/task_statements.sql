-- The statements of each accepted task. The texts between $$ are the T-SQL formats.
WITH mapped AS (
    SELECT *, replace(new_user, '''', '''''') AS user_text, replace(new_user, ']', ']]') AS user_word,
           replace(login_name, '''', '''''') AS login_text, replace(login_name, ']', ']]') AS login_word
    FROM task_principals
), roles AS (
    SELECT *, replace(role_name, '''', '''''') AS role_text, replace(role_name, ']', ']]') AS role_word
    FROM plan_tasks JOIN snapshot_roles USING (snapshot_id)
    WHERE status = 'ok' AND (user_key IS NULL OR user_key = lower(rtrim(role_name, ' ')))
), grants AS (
    SELECT request_id, user_word, p.*, if(state = 'W', ' WITH GRANT OPTION', '') AS suffix,
           if(state = 'W', 'GRANT', state_desc) || ' ' || permission_name AS command,
           format('[{}].[{}]', replace(schema_name, ']', ']]'), replace(object_name, ']', ']]')) AS object_word,
           replace(object_word, '''', '''''') AS object_text,
           format($$IF NOT EXISTS (SELECT * FROM sys.database_permissions WHERE class_desc = '{}' $$
                  || $$AND grantee_principal_id = DATABASE_PRINCIPAL_ID('{}') $$
                  || $$AND Permission_Name = '{}' AND State_Desc = '{}'$$,
                  class_desc, user_text, replace(permission_name, '''', ''''''), replace(state_desc, '''', ''''''))
               AS guard
    FROM mapped m
    JOIN snapshot_permissions p ON p.snapshot_id = m.snapshot_id AND lower(rtrim(p.user_name, ' ')) = original_key
)
SELECT request_id, m.snapshot_id, 'LOGINS' AS section, 1 AS part,
       format($$IF NOT EXISTS (SELECT * FROM sys.server_principals WHERE name = N'{}') $$
              || $$BEGIN CREATE LOGIN [{}]{}{} END$$,
              login_text, login_word,
              if(m.login_type IN ('U', 'G'), ' FROM WINDOWS ',
                 format(' WITH PASSWORD = 0x{} HASHED', hex(password_hash))),
              if(copy_sid AND m.login_type = 'S', ', SID=0x' || hex(sid), '')) AS statement
FROM mapped m JOIN snapshot_users u ON u.snapshot_id = m.snapshot_id AND lower(rtrim(u.user_name, ' ')) = original_key
WHERE create_logins AND NOT is_role
UNION ALL
SELECT request_id, snapshot_id, 'LOGINS', 2, format('ALTER LOGIN [{}] DISABLE', replace(login_name, ']', ']]'))
FROM plan_tasks JOIN snapshot_users USING (snapshot_id)
WHERE status = 'ok' AND create_logins AND is_disabled AND (user_key IS NULL OR user_key = lower(rtrim(user_name, ' ')))
UNION ALL
SELECT request_id, snapshot_id, 'REPAIR USERS', 1,
       format($$IF EXISTS (SELECT * FROM sys.database_principals dp LEFT JOIN sys.server_principals sp $$
              || $$ON dp.sid = sp.sid WHERE dp.type = 'S' AND sp.sid IS NULL AND dp.name = N'{0}') $$
              || $$EXEC sp_change_users_login 'Auto_Fix', '{0}';$$, user_text)
FROM mapped WHERE NOT is_role AND login_type = 'S'
UNION ALL
SELECT request_id, snapshot_id, 'USERS', 1,
       format($$IF NOT EXISTS (SELECT * FROM sys.database_principals WHERE name = N'{}') $$
              || $$CREATE USER [{}] FOR LOGIN [{}]{};$$,
              user_text, user_word, login_word,
              coalesce(' WITH DEFAULT_SCHEMA=[' || replace(default_schema, ']', ']]') || ']', ''))
FROM mapped WHERE NOT is_role
UNION ALL
SELECT request_id, snapshot_id, 'ROLES', 1,
       format($$IF NOT EXISTS (SELECT * FROM sys.database_principals WHERE name = N'{}' AND type = 'R') $$
              || $$CREATE ROLE [{}] AUTHORIZATION [dbo]$$, role_text, role_word)
FROM roles WHERE role_type = 'R'
UNION ALL
SELECT request_id, snapshot_id, 'ROLES', 2,
       format($$IF NOT EXISTS (SELECT * FROM sys.database_principals WHERE name = N'{}' AND type = 'A') $$
              || $$CREATE APPLICATION ROLE [{}] WITH PASSWORD = $(APP_ROLE_PASSWORD) {}$$,
              role_text, role_word, coalesce(', DEFAULT_SCHEMA=[' || replace(default_schema, ']', ']]') || ']', ''))
FROM roles WHERE role_type = 'A' AND user_key IS NULL
UNION ALL
SELECT request_id, m.snapshot_id, 'ROLE ASSIGNMENTS', 1,
       format($$IF IS_ROLEMEMBER('{0}','{1}') = 0 EXEC sp_addrolemember @RoleName = '{0}', @membername = '{1}'$$,
              replace(role_name, '''', ''''''), user_text)
FROM mapped m
JOIN snapshot_memberships e ON e.snapshot_id = m.snapshot_id AND lower(rtrim(e.user_name, ' ')) = original_key
UNION ALL
SELECT request_id, snapshot_id, 'OBJECT PERMISSIONS', 1,
       format($${} AND major_id = OBJECT_ID(N'{}') AND minor_id = {} ) {} ON {} {}TO [{}]{}$$, guard, object_text,
              coalesce(format($$columnproperty(object_id(N'{}'),N'{}', 'columnid')$$,
                              object_text, replace(column_name, '''', '''''')), '0'),
              command, object_word, coalesce('([' || replace(column_name, ']', ']]') || '])', ''), user_word, suffix)
FROM grants WHERE class_desc = 'OBJECT_OR_COLUMN' AND object_word IS NOT NULL
UNION ALL
SELECT request_id, snapshot_id, 'SCHEMA PERMISSIONS', 1,
       format($${} AND major_id = SCHEMA_ID(N'{}')) {} ON SCHEMA :: [{}] TO [{}]{};$$,
              guard, replace(schema_name, '''', ''''''), command, replace(schema_name, ']', ']]'), user_word, suffix)
FROM grants WHERE class_desc = 'SCHEMA' AND schema_name IS NOT NULL
UNION ALL
SELECT request_id, snapshot_id, 'DATABASE PERMISSIONS', 1,
       format('{} AND major_id = 0) {} TO [{}]{};', guard, command, user_word, suffix)
FROM grants WHERE class_desc = 'DATABASE'
