WITH fresh_lines AS (
    SELECT server_name, database_name, 'user' AS kind, [user_name, login_name] AS line FROM capture_users
    UNION
    SELECT server_name, database_name, 'role', [role_name, (role_type = 'R')::VARCHAR] FROM capture_roles
    UNION
    SELECT server_name, database_name, kind,
           [user_name, role_name, if(state = 'W' AND kind <> 'database', NULL, state_desc), permission_name,
            schema_name, object_name]
    FROM live_access
), events AS (
    SELECT server_name, 'given' AS event FROM snapshot_headers
    UNION ALL
    SELECT server_name, 'added' FROM snapshot_everything
    UNION ALL
    SELECT server_name, 'purged' FROM expired_snapshots
    UNION ALL
    SELECT server_name, 'reported' FROM fresh_lines SEMI JOIN select_databases USING (server_name, database_name)
    UNION ALL
    SELECT server_name, 'reported'
    FROM current_permissions
    ANTI JOIN snapshot_everything USING (server_name, database_name)
    ANTI JOIN expired_snapshots USING (snapshot_id)
)
SELECT server_name, count(*) FILTER (event = 'added') AS n_added, count(*) FILTER (event = 'purged') AS n_purged,
       count(*) FILTER (event = 'given') + n_added - n_purged AS n_stored,
       count(*) FILTER (event = 'reported') AS n_report_rows
FROM events
GROUP BY server_name
