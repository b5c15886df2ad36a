SELECT request_id, statement, status
FROM task_lines
WHERE request_type = 'apply' AND section = 'LOGINS' AND part = 1
