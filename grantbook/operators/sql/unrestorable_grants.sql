WITH live_columns AS (
    SELECT o.*, c.name AS column_name
    FROM live_objects o JOIN sys_securables c USING (server_name, database_name, major_id)
    WHERE c.kind = 'COLUMN'
)
SELECT g.* EXCLUDE (snapshot_id, capture_date),
       CASE WHEN user_name NOT IN (SELECT u.user_name FROM snapshot_users u WHERE u.snapshot_id = g.snapshot_id)
             AND user_name NOT IN (SELECT r.role_name FROM snapshot_roles r WHERE r.snapshot_id = g.snapshot_id)
            THEN 'unmapped_grantee'
            WHEN schema_name IS NOT NULL AND NOT EXISTS (
                SELECT 1 FROM sys_securables s
                WHERE s.server_name = g.server_name AND s.database_name = g.database_name
                  AND s.kind = 'SCHEMA' AND s.name = g.schema_name)
            THEN 'missing_schema'
            WHEN object_name IS NOT NULL AND NOT EXISTS (
                SELECT 1 FROM live_objects o
                WHERE o.server_name = g.server_name AND o.database_name = g.database_name
                  AND o.schema_name = g.schema_name AND o.object_name = g.object_name)
            THEN 'missing_object'
            WHEN column_name IS NOT NULL AND NOT EXISTS (
                SELECT 1 FROM live_columns c
                WHERE c.server_name = g.server_name AND c.database_name = g.database_name
                  AND c.schema_name = g.schema_name AND c.object_name = g.object_name
                  AND c.column_name = g.column_name)
            THEN 'missing_column' END AS reason
FROM current_grants g JOIN select_databases USING (server_name, database_name)
WHERE reason IS NOT NULL
