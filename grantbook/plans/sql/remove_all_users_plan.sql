SELECT * EXCLUDE (request_type), 'ok' AS status FROM emptying_lines WHERE request_type = 'remove_all_users'
UNION ALL
SELECT request_id, server_name, NULL, 1, NULL, 'invalid_request'
FROM keyed_requests
WHERE request_type = 'remove_all_users' AND coalesce(database_key, '') = ''
