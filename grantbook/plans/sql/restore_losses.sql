WITH restores AS (
    SELECT s.request_id, s.server_name, s.database_name, s.snapshot_id
    FROM resolve_snapshot s JOIN access_requests USING (request_id)
    WHERE request_type = 'restore' AND status = 'ok'
), recreated AS (
    SELECT snapshot_id, user_name FROM snapshot_users
    UNION
    SELECT snapshot_id, role_name FROM snapshot_roles WHERE role_type = 'A'
)
SELECT r.*, 'user' AS kind, name
FROM restores r JOIN droppable_users USING (server_name, database_name)
WHERE NOT EXISTS (
    SELECT 1 FROM recreated c
    WHERE c.snapshot_id = r.snapshot_id AND lower(rtrim(user_name, ' ')) = lower(rtrim(name, ' ')))
UNION ALL
SELECT r.*, 'schema_owner', name FROM restores r JOIN schema_ownership_resets USING (server_name, database_name)
