WITH RECURSIVE steps AS (
    SELECT DISTINCT server_name, database_name, user_name, role_name
    FROM current_snapshots JOIN snapshot_memberships USING (snapshot_id)
), walks AS (
    SELECT *, [user_name, role_name] AS visited FROM steps WHERE user_name <> role_name
    UNION ALL
    SELECT w.server_name, w.database_name, w.user_name, s.role_name, list_append(visited, s.role_name)
    FROM walks w
    JOIN steps s ON s.server_name = w.server_name AND s.database_name = w.database_name AND s.user_name = w.role_name
    WHERE NOT list_contains(visited, s.role_name)
)
SELECT server_name, database_name, user_name, role_name, (min(len(visited)) - 1)::INTEGER AS depth
FROM walks
GROUP BY ALL
