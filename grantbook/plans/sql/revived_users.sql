WITH removals AS (
    SELECT r.* FROM keyed_requests r
    ANTI JOIN protected_users p ON p.server_name = r.server_name AND lower(rtrim(p.user_name, ' ')) = r.user_key
    WHERE request_type = 'remove_login' AND user_key <> ''
), accounts AS (
    SELECT m.*,
           NOT EXISTS (SELECT 1 FROM keyed_principals p WHERE p.server_name = m.server_name
                       AND p.database_key = lower(rtrim(m.database_name, ' '))
                       AND p.name_key = lower(rtrim(m.new_user, ' '))) AS creates_user,
           create_logins AND NOT EXISTS (
               SELECT 1 FROM keyed_principals p WHERE p.server_name = m.server_name AND p.database_key IS NULL
               AND p.name_key = lower(rtrim(m.login_name, ' '))) AS creates_login
    FROM task_principals m
    WHERE request_type IN ('apply', 'restore') AND NOT is_role
)
SELECT m.request_id, m.server_name, m.database_name, m.snapshot_id, m.new_user AS user_name, m.login_name,
       creates_user, creates_login, min(removal.requested_at) AS removal_requested_at
FROM accounts m
JOIN access_requests r ON r.request_id = m.request_id
JOIN removals removal ON removal.server_name = m.server_name AND removal.requested_at < r.requested_at
WHERE (creates_user OR creates_login)
  AND removal.user_key IN (lower(rtrim(m.new_user, ' ')), lower(rtrim(m.login_name, ' ')))
GROUP BY ALL
