WITH checked AS (
    SELECT request_id, server_name, user_key, drop_login,
           if(user_key <> '', (
               SELECT min(reason) FROM protected_users p
               WHERE p.server_name = r.server_name AND lower(rtrim(p.user_name, ' ')) = user_key
           ), 'invalid_request') AS refusal
    FROM keyed_requests r WHERE request_type = 'remove_login'
), lines AS (
    SELECT request_id, server_name, NULL AS database_name, 0 AS part, NULL AS name, NULL AS statement,
           refusal AS status
    FROM checked WHERE refusal IS NOT NULL
    UNION
    SELECT request_id, j.server_name, database_name, 1, user_name,
           format('USE [{}]; DROP USER [{}];', replace(database_name, ']', ']]'), replace(user_name, ']', ']]')),
           if(user_name IS NULL, 'no_databases', 'ok')
    FROM checked j LEFT JOIN login_footprint USING (request_id) WHERE refusal IS NULL
    UNION
    SELECT request_id, j.server_name, NULL, 2, login_name, format('DROP LOGIN [{}]', replace(login_name, ']', ']]')),
           if(login_name IS NULL, 'no_login', 'ok')
    FROM checked j LEFT JOIN live_logins l ON l.server_name = j.server_name AND login_key = user_key
    WHERE refusal IS NULL AND drop_login IS NOT false
)
SELECT request_id, server_name, database_name,
       row_number() OVER (PARTITION BY request_id ORDER BY part, database_name, name) AS seq, statement, status
FROM lines
