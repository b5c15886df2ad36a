-- Every id that a principal, or public, reaches within its level; itself at depth 0.
WITH RECURSIVE steps AS (
    SELECT DISTINCT * FROM sys_role_members
), starts AS (
    SELECT server_name, database_name, principal_id FROM sys_principals
    UNION
    SELECT server_name, database_name, 0 FROM sys_principals
), walks AS (
    SELECT *, principal_id AS reached, [principal_id] AS visited FROM starts
    UNION ALL
    SELECT w.server_name, w.database_name, principal_id, role_principal_id, list_append(visited, role_principal_id)
    FROM walks w
    JOIN steps s ON s.server_name = w.server_name AND s.database_name IS NOT DISTINCT FROM w.database_name
                AND s.member_principal_id = w.reached
    WHERE NOT list_contains(visited, role_principal_id)
)
SELECT server_name, database_name, principal_id, reached, min(len(visited)) - 1 AS depth FROM walks GROUP BY ALL
