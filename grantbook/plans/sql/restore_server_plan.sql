WITH lost AS (
    SELECT server_name, permission_name, permission_type_desc, login_name
    FROM snapshot_headers JOIN snapshot_server_permissions USING (snapshot_id)
    WHERE database_name = '{Server-Permissions}'
    QUALIFY rank() OVER (PARTITION BY server_name ORDER BY capture_date DESC, snapshot_id DESC) = 1
    EXCEPT SELECT * FROM capture_server_role_members
    EXCEPT SELECT * FROM capture_server_permissions
), live_names AS (
    SELECT server_name, list(lower(rtrim(name, ' '))) AS names
    FROM sys_principals WHERE database_name IS NULL GROUP BY ALL
), judged AS (
    SELECT *, CASE WHEN NOT list_contains(names, lower(rtrim(login_name, ' '))) THEN 'no_login'
                   WHEN permission_type_desc = 'SERVER_PERMISSION' AND regexp_full_match(
                        permission_name, '([^ ]* )?(CONNECT|IMPERSONATE|ALTER|CONTROL|TAKE OWNERSHIP|VIEW DEFINITION)')
                   THEN 'unknown_securable' ELSE 'ok' END AS status
    FROM lost JOIN live_names USING (server_name)
)
SELECT server_name,
       row_number() OVER (PARTITION BY server_name ORDER BY login_name, permission_type_desc, permission_name) AS seq,
       login_name, permission_name,
       CASE WHEN status <> 'ok' THEN NULL
            WHEN permission_type_desc <> 'SERVER_PERMISSION'
            THEN format('ALTER SERVER ROLE [{}] ADD MEMBER [{}];', replace(permission_name, ']', ']]'),
                        replace(login_name, ']', ']]'))
            WHEN starts_with(permission_name, 'GRANT_WITH_GRANT_OPTION ')
            THEN format('USE [master]; GRANT {} TO [{}] WITH GRANT OPTION;', permission_name[25:],
                        replace(login_name, ']', ']]'))
            ELSE format('USE [master]; {} TO [{}];', permission_name, replace(login_name, ']', ']]')) END AS statement,
       status
FROM judged
