SELECT * EXCLUDE (request_type, part) FROM task_lines WHERE request_type = 'apply'
