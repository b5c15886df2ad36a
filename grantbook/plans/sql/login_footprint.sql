SELECT DISTINCT request_id, p.server_name, p.database_name, p.name AS user_name
FROM keyed_requests r JOIN sys_principals p ON p.server_name = r.server_name AND lower(rtrim(p.name, ' ')) = user_key
WHERE request_type = 'remove_login' AND p.database_name IS NOT NULL
