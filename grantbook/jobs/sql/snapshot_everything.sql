SELECT * REPLACE (snapshot_id + (SELECT count(*) FROM snapshot_server) AS snapshot_id), 0::BIGINT AS n_server_facts
FROM snapshot_all_databases
UNION ALL
SELECT snapshot_id, server_name, database_name, capture_date, 0, 0, 0, 0, 0, 0, n_role_members + n_permissions
FROM snapshot_server
