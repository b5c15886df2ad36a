WITH copies AS (
    SELECT *, count(*) OVER (PARTITION BY database_name, role_name) AS n_copies
    FROM (
        SELECT DISTINCT snapshot_id, server_name, database_name, role_name
        FROM current_snapshots JOIN snapshot_roles USING (snapshot_id)
    )
), holders AS (
    SELECT c.database_name, role_name, class_desc, state, permission_name, schema_name, object_name, column_name,
           list(c.server_name) AS servers, count(*) AS n_holding
    FROM copies c JOIN current_grants g ON g.snapshot_id = c.snapshot_id AND g.user_name = c.role_name
    GROUP BY ALL
)
SELECT server_name, database_name, role_name, class_desc, state, permission_name, schema_name, object_name,
       column_name, if(2 * n_holding > n_copies, 'missing', 'extra') AS drift, n_holding, n_copies
FROM copies JOIN holders USING (database_name, role_name)
WHERE list_contains(servers, server_name) <> (2 * n_holding > n_copies)
