SELECT server_name, database_name, name AS role_name, type AS role_type, type_desc AS role_type_desc,
       default_schema_name AS default_schema
FROM distinct_principals
WHERE database_name IS NOT NULL AND type_desc IN ('DATABASE_ROLE', 'APPLICATION_ROLE')
  AND NOT is_fixed_role AND principal_id <> 0
