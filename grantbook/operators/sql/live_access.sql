SELECT *, 'membership' AS kind FROM capture_role_memberships
UNION ALL BY NAME
SELECT * EXCLUDE (class_desc), 'object' AS kind FROM capture_object_permissions
UNION ALL BY NAME
SELECT *, 'schema' AS kind FROM capture_schema_permissions
UNION ALL BY NAME
SELECT *, 'database' AS kind FROM capture_database_permissions
