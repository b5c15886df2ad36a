SELECT server_name, database_name, state, state_desc, permission_name, s.name AS schema_name, user_name
FROM grants_with_grantee
JOIN distinct_securables s USING (server_name, database_name, major_id)
WHERE class_desc = 'SCHEMA' AND s.kind = 'SCHEMA'
