WITH pending AS MATERIALIZED (
    SELECT c.*, lower(rtrim(c.database_name, ' ')) AS database_key, lower(rtrim(principal, ' ')) AS name_key,
           lower(rtrim(role_name, ' ')) AS role_key,
           EXISTS (SELECT 1 FROM select_databases d WHERE d.server_name = c.server_name
                   AND lower(rtrim(d.database_name, ' ')) = lower(rtrim(c.database_name, ' '))) AS has_database
    FROM pending_changes c
), mapped AS MATERIALIZED (
    SELECT *, lower(rtrim(new_user, ' ')) AS name_key, lower(rtrim(login_name, ' ')) AS login_key,
           lower(rtrim(database_name, ' ')) AS database_key
    FROM task_principals WHERE request_type = 'apply' AND login_name IS NOT NULL
), on_server AS (
    SELECT * FROM keyed_principals WHERE database_key IS NULL
), scripted AS (
    SELECT m.request_id, login_key, if(copy_sid AND m.login_type = 'S', u.sid, NULL) AS new_sid,
           CASE WHEN (m.login_type NOT IN ('U', 'G') AND password_hash IS NULL)
                  OR (copy_sid AND m.login_type = 'S' AND u.sid IS NULL) THEN 'missing_credential'
                WHEN copy_sid AND m.login_type = 'S'
                 AND EXISTS (SELECT 1 FROM on_server s WHERE s.server_name = m.server_name AND s.sid = u.sid)
                THEN 'sid_in_use' END AS fault
    FROM mapped m
    JOIN snapshot_users u ON u.snapshot_id = m.snapshot_id AND lower(rtrim(u.user_name, ' ')) = original_key
    SEMI JOIN pending p ON p.request_id = m.request_id AND p.kind = 'login' AND p.name_key = m.login_key
), usable_logins AS (
    SELECT request_id, login_key, new_sid AS sid FROM scripted
    QUALIFY count(fault) OVER (PARTITION BY request_id, login_key) = 0
    UNION
    SELECT request_id, login_key, s.sid
    FROM mapped m JOIN on_server s ON s.server_name = m.server_name AND s.name_key = m.login_key
), user_faults AS (
    SELECT m.request_id, m.name_key,
           max(CASE WHEN l.login_key IS NULL THEN 'missing_login'
                    WHEN p.sid IS NOT NULL THEN 'login_has_user' END) AS user_fault
    FROM mapped m
    SEMI JOIN pending c ON c.request_id = m.request_id AND c.kind = 'user' AND c.name_key = m.name_key
    LEFT JOIN usable_logins l ON l.request_id = m.request_id AND l.login_key = m.login_key
    LEFT JOIN keyed_principals p ON p.server_name = m.server_name AND p.database_key = m.database_key AND p.sid = l.sid
    GROUP BY ALL
), paths AS (
    SELECT s.server_name, lower(rtrim(s.database_name, ' ')) AS database_key, lower(rtrim(s.name, ' ')) AS schema_key,
           lower(rtrim(o.name, ' ')) AS object_key, lower(rtrim(c.name, ' ')) AS column_key
    FROM sys_securables s
    LEFT JOIN sys_securables o ON o.kind = 'OBJECT' AND o.server_name = s.server_name
                              AND o.database_name = s.database_name AND o.schema_id = s.major_id
    LEFT JOIN sys_securables c ON c.kind = 'COLUMN' AND c.server_name = s.server_name
                              AND c.database_name = s.database_name AND c.major_id = o.major_id
    WHERE s.kind = 'SCHEMA'
), judged AS (
    SELECT c.*, CASE
        WHEN NOT has_database THEN 'no_database'
        WHEN kind = 'login'
        THEN (SELECT min(fault) FROM scripted s WHERE s.request_id = c.request_id AND s.login_key = c.name_key)
        WHEN kind = 'user' THEN user_fault
        WHEN kind = 'role' THEN NULL
        WHEN user_fault IS NOT NULL THEN 'missing_principal'
        WHEN kind = 'membership'
         AND NOT EXISTS (SELECT 1 FROM keyed_principals p WHERE p.server_name = c.server_name
                         AND p.database_key = c.database_key AND p.name_key = c.role_key)
         AND NOT EXISTS (SELECT 1 FROM pending r
                         WHERE r.request_id = c.request_id AND r.kind = 'role' AND r.name_key = c.role_key)
        THEN 'missing_role'
        WHEN kind IN ('schema', 'object') AND NOT EXISTS (
            SELECT 1 FROM paths p WHERE p.server_name = c.server_name AND p.database_key = c.database_key
            AND schema_key = lower(rtrim(schema_name, ' '))
            AND (object_name IS NULL OR object_key = lower(rtrim(object_name, ' ')))
            AND (column_name IS NULL OR column_key = lower(rtrim(column_name, ' '))))
        THEN 'missing_securable' END AS reason
    FROM pending c LEFT JOIN user_faults USING (request_id, name_key)
)
SELECT * EXCLUDE (database_key, name_key, role_key, has_database) FROM judged WHERE reason IS NOT NULL
