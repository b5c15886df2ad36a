SELECT request_id, statement
FROM task_lines
WHERE request_type = 'apply' AND section = 'LOGINS' AND part = 2
