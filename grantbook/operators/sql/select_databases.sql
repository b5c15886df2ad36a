SELECT DISTINCT server_name, name AS database_name, database_id <= 4 AS is_system
FROM sys_databases
WHERE state = 0 AND source_database_id IS NULL
