SELECT * EXCLUDE (request_type) FROM runnable_task_lines WHERE request_type = 'apply'
