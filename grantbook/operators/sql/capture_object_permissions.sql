SELECT server_name, database_name, state, state_desc, permission_name, schema_name, object_name, user_name,
       class_desc, c.name AS column_name
FROM grants_with_grantee
JOIN live_objects USING (server_name, database_name, major_id)
LEFT JOIN (SELECT * FROM distinct_securables WHERE kind = 'COLUMN') c
  USING (server_name, database_name, major_id, minor_id)
WHERE class_desc = 'OBJECT_OR_COLUMN'
