SELECT DISTINCT server_name, database_name, name,
       format('ALTER AUTHORIZATION ON SCHEMA:: [{}] TO dbo;', replace(name, ']', ']]')) AS statement
FROM sys_securables
WHERE kind = 'SCHEMA' AND major_id BETWEEN 5 AND 1000 AND principal_id <> 1
