SELECT request_id, request_type, server_name, database_name,
       row_number() OVER (PARTITION BY request_id ORDER BY seq) AS seq, section,
       'USE [' || replace(database_name, ']', ']]') || ']; ' || statement AS statement, status
FROM task_lines
WHERE status <> 'ok' OR NOT (statement = '' OR starts_with(statement, 'USE ') OR starts_with(statement, '--'))
