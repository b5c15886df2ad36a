-- Follows every user's roles again for every dropped role, and once with none dropped.
WITH RECURSIVE roles AS (
    SELECT DISTINCT snapshot_id, server_name, database_name, role_name AS dropped
    FROM current_snapshots JOIN snapshot_roles USING (snapshot_id) WHERE role_type = 'R'
), worlds AS (
    SELECT DISTINCT snapshot_id, dropped, unnest([dropped, NULL]) AS gone, user_name AS person
    FROM roles JOIN snapshot_users USING (snapshot_id)
), walks AS (
    SELECT *, person AS source FROM worlds
    UNION
    SELECT w.snapshot_id, dropped, gone, person, role_name
    FROM walks w JOIN snapshot_memberships m ON m.snapshot_id = w.snapshot_id AND m.user_name = w.source
    WHERE gone IS NULL OR gone NOT IN (m.user_name, m.role_name)
), allowed AS (
    SELECT s.snapshot_id, dropped, gone, person,
           [class_desc, permission_name, schema_name, object_name, column_name] AS what
    FROM (SELECT * FROM walks UNION SELECT *, 'public' FROM worlds) s
    JOIN snapshot_permissions p ON p.snapshot_id = s.snapshot_id AND p.user_name = s.source
    WHERE state IN ('G', 'W', 'D') AND source IS DISTINCT FROM gone
    GROUP BY ALL HAVING NOT bool_or(state = 'D')
), differences AS (
    SELECT snapshot_id, dropped, person, if(count(gone) = 0, 'lost', 'gained') AS effect
    FROM allowed GROUP BY snapshot_id, dropped, person, what HAVING count(*) = 1
    UNION ALL
    SELECT snapshot_id, dropped, person, if(source = dropped, 'held', 'role lost')
    FROM walks GROUP BY snapshot_id, dropped, person, source HAVING count(*) = 1
)
SELECT server_name, database_name, dropped AS role_name, count(*) FILTER (effect = 'held') AS n_users,
       count(DISTINCT person) FILTER (effect <> 'held') AS n_affected, count(*) FILTER (effect = 'lost') AS n_lost,
       count(*) FILTER (effect = 'gained') AS n_gained, count(*) FILTER (effect = 'role lost') AS n_roles_lost
FROM roles LEFT JOIN differences USING (snapshot_id, dropped)
GROUP BY ALL
