WITH sets AS (
    SELECT server_name, database_name, user_name AS role_name, count(*) AS n_grants,
           list_sort(list(json_array(class_desc, state, permission_name, schema_name, object_name,
                                     column_name)::VARCHAR)) AS entries
    FROM current_grants g
    WHERE EXISTS (
        SELECT 1 FROM snapshot_roles r
        WHERE r.snapshot_id = g.snapshot_id AND r.role_name = g.user_name AND r.role_type = 'R'
    )
    GROUP BY ALL
)
SELECT server_name, database_name, role_name, min(role_name) OVER alike AS group_role,
       count(*) OVER alike AS n_roles, n_grants
FROM sets
WINDOW alike AS (PARTITION BY server_name, database_name, entries)
QUALIFY n_roles > 1
