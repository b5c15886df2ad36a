WITH matched AS (
    SELECT o.*, login_name,
           EXISTS (SELECT 1 FROM sys_principals p WHERE p.server_name = o.server_name
                   AND p.database_name = o.database_name AND p.name = o.user_name AND p.sid IS NOT NULL) AS has_sid,
           EXISTS (SELECT 1 FROM sys_principals p WHERE p.server_name = o.server_name
                   AND p.database_name = o.database_name AND p.sid = l.sid) AS is_taken
    FROM orphaned_users o
    LEFT JOIN live_logins l ON l.server_name = o.server_name AND login_key = lower(rtrim(user_name, ' ')) AND type = 'S'
    QUALIFY row_number() OVER (PARTITION BY o.server_name, database_name, user_name
                               ORDER BY login_name, principal_id) = 1
), judged AS (
    SELECT *, CASE WHEN NOT has_sid THEN 'no_sid' WHEN login_name IS NULL THEN 'no_login'
                   WHEN is_taken OR row_number() OVER same_login > 1 THEN 'login_has_user' ELSE 'ok' END AS status
    FROM matched
    WINDOW same_login AS (PARTITION BY server_name, database_name, login_name, has_sid ORDER BY user_name)
)
SELECT server_name, database_name,
       row_number() OVER (PARTITION BY server_name, database_name ORDER BY user_name) AS seq, user_name,
       if(status = 'ok', format('USE [{}]; ALTER USER [{}] WITH LOGIN = [{}];', replace(database_name, ']', ']]'),
                                replace(user_name, ']', ']]'), replace(login_name, ']', ']]')), NULL) AS statement,
       status
FROM judged
