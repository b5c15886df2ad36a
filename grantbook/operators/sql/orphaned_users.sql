SELECT DISTINCT server_name, database_name, name AS user_name
FROM sys_principals u
WHERE database_name IS NOT NULL AND type = 'S' AND principal_id >= 5
  AND NOT EXISTS (
      SELECT 1 FROM sys_principals l WHERE l.database_name IS NULL AND l.server_name = u.server_name AND l.sid = u.sid
  )
