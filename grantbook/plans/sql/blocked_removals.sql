WITH dropped AS (
    SELECT request_id, f.server_name, f.database_name, user_name, false AS resets_schemas
    FROM login_footprint f JOIN remove_login_plan p USING (request_id, database_name)
    UNION
    SELECT request_id, u.server_name, u.database_name, name, true
    FROM emptying_lines JOIN droppable_users u USING (server_name, database_name, statement)
    WHERE request_type <> 'restore' OR request_id IN (SELECT request_id FROM resolve_snapshot WHERE status = 'ok')
), owned AS (
    SELECT s.server_name, s.database_name, s.kind, s.major_id, s.name,
           if(s.kind = 'SCHEMA', s.principal_id, d.principal_id) AS principal_id,
           'ALTER AUTHORIZATION ON ' || s.kind || ':: ['
           || if(s.kind = 'SCHEMA', '', replace(home.name, ']', ']]') || '].[')
           || replace(s.name, ']', ']]') || '] TO dbo;' AS statement
    FROM sys_securables s
    LEFT JOIN sys_object_details d
      ON d.server_name = s.server_name AND d.database_name = s.database_name AND d.object_id = s.major_id
    LEFT JOIN sys_securables home ON home.server_name = s.server_name AND home.database_name = s.database_name
                                 AND home.kind = 'SCHEMA' AND home.major_id = s.schema_id
    WHERE s.kind IN ('SCHEMA', 'OBJECT')
)
SELECT DISTINCT request_id, o.server_name, o.database_name, user_name, kind, major_id, o.name, o.statement
FROM owned o
JOIN sys_principals p USING (server_name, database_name, principal_id)
JOIN dropped d ON d.server_name = o.server_name AND d.database_name = o.database_name AND d.user_name = p.name
WHERE NOT (resets_schemas AND kind = 'SCHEMA' AND EXISTS (
    SELECT 1 FROM schema_ownership_resets r
    WHERE r.server_name = o.server_name AND r.database_name = o.database_name AND r.name = o.name))
