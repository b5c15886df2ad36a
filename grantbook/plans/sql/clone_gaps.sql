SELECT request_id, c.server_name, c.database_name, n_roles, n_grants,
       if(EXISTS (SELECT 1 FROM sys_databases d
                  WHERE d.server_name = c.server_name AND d.name = c.database_name AND d.state_desc = 'ONLINE'),
          'no_role', 'not_online') AS reason
FROM keyed_requests r
JOIN current_snapshots c ON c.server_name = r.server_name
JOIN holdings_by_key h ON h.snapshot_id = c.snapshot_id AND h.user_key = r.user_key
WHERE request_type = 'clone'
  AND NOT EXISTS (SELECT 1 FROM clone_targets t WHERE t.request_id = r.request_id AND t.database_name = c.database_name)
