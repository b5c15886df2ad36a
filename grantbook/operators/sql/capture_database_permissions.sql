SELECT server_name, database_name, state, state_desc, permission_name, user_name
FROM grants_with_grantee
WHERE class_desc = 'DATABASE'
