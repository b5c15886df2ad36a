WITH compared AS (
    SELECT * FROM current_snapshots JOIN select_databases USING (server_name, database_name)
)
SELECT server_name, database_name, kind, user_name, role_name, state, permission_name, schema_name, object_name,
       column_name
FROM live_access JOIN compared USING (server_name, database_name)
EXCEPT
SELECT server_name, database_name, 'membership', user_name, role_name, NULL, NULL, NULL, NULL, NULL
FROM snapshot_memberships JOIN compared USING (snapshot_id)
EXCEPT
SELECT server_name, database_name,
       CASE class_desc WHEN 'OBJECT_OR_COLUMN' THEN 'object' WHEN 'SCHEMA' THEN 'schema'
                       WHEN 'DATABASE' THEN 'database' END,
       user_name, NULL, state, permission_name, schema_name, object_name, column_name
FROM current_grants
