-- What a snapshot of each listed database would hold.
WITH facts AS (
    SELECT server_name, database_name, kind FROM live_access
    UNION ALL
    SELECT server_name, database_name, 'user' FROM capture_users
    UNION ALL
    SELECT server_name, database_name, 'role' FROM capture_roles
)
SELECT server_name, database_name, TIMESTAMP '2024-05-01 02:00:00' AS capture_date,
       count(*) FILTER (kind = 'user') AS n_users, count(*) FILTER (kind = 'role') AS n_roles,
       count(*) FILTER (kind = 'membership') AS n_memberships,
       count(*) FILTER (kind = 'object') AS n_object_permissions,
       count(*) FILTER (kind = 'schema') AS n_schema_permissions,
       count(*) FILTER (kind = 'database') AS n_database_permissions
FROM (SELECT DISTINCT server_name, name AS database_name FROM sys_databases)
LEFT JOIN facts USING (server_name, database_name)
GROUP BY ALL
