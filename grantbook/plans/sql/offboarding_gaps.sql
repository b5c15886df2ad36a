SELECT request_id, r.server_name, group_key,
       (SELECT count(DISTINCT (u.database_name, u.name, u.sid))
        FROM sys_principals u JOIN live_logins l USING (server_name, sid)
        WHERE u.server_name = r.server_name AND u.database_name IS NOT NULL AND l.login_key = r.user_key
          AND lower(rtrim(u.name, ' ')) <> r.user_key) AS n_renamed_users,
       n_logins - count(*) AS n_other_logins, n_servers - 1 AS n_other_servers
FROM keyed_requests r
JOIN linked_login_groups g ON g.server_name = r.server_name AND lower(rtrim(login_name, ' ')) = user_key
WHERE request_type = 'remove_login'
GROUP BY request_id, r.server_name, r.user_key, group_key, n_logins, n_servers
HAVING n_renamed_users + n_other_logins > 0
