SELECT u.server_name, u.database_name, u.name AS user_name, u.type AS user_type, u.type_desc AS user_type_desc,
       u.default_schema_name AS default_schema, l.name AS login_name, l.type AS login_type, l.is_disabled,
       hex(l.sid) AS sid_hex, hex(l.password_hash) AS password_hash_hex
FROM distinct_principals u
JOIN distinct_principals l USING (server_name, sid)
WHERE u.database_name IS NOT NULL AND l.database_name IS NULL
  AND u.type_desc IN ('SQL_USER', 'WINDOWS_USER', 'WINDOWS_GROUP')
  AND u.name NOT IN ('dbo', 'guest', 'INFORMATION_SCHEMA', 'sys')
