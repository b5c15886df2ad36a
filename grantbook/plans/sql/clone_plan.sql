SELECT * EXCLUDE (request_type, part) FROM task_lines WHERE request_type = 'clone'
UNION ALL
SELECT request_id, server_name, NULL, 1, NULL, NULL, 'invalid_request'
FROM access_requests
WHERE request_type = 'clone' AND (trim(user_name, ' ') <> '' AND trim(new_user, ' ') <> '') IS NOT true
