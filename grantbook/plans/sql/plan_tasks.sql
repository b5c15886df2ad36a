-- Each application of one snapshot to one database that a request asks for.
SELECT request_id, request_type, r.server_name, s.snapshot_id, s.database_name AS source_database,
       s.destination_database AS database_name, user_key, create_logins IS NOT false AS create_logins,
       copy_sid IS NOT false AS copy_sid,
       CASE WHEN status = 'ok' AND request_id IN (SELECT request_id FROM parse_user_mappings WHERE position = 0)
            THEN 'invalid_mapping' ELSE status END AS status
FROM keyed_requests r JOIN resolve_snapshot s USING (request_id)
WHERE request_type = 'apply'
UNION
SELECT request_id, request_type, r.server_name, s.snapshot_id, s.database_name, s.database_name, NULL, true, true,
       if(database_key <> '', status, 'invalid_request')
FROM keyed_requests r JOIN resolve_snapshot s USING (request_id)
WHERE request_type = 'restore'
UNION
SELECT request_id, request_type, r.server_name, c.snapshot_id, c.database_name, c.database_name, user_key,
       create_logins IS NOT false, copy_sid IS true, 'ok'
FROM keyed_requests r
JOIN clone_targets t USING (request_id)
JOIN current_snapshots c ON c.server_name = t.server_name AND c.database_name = t.database_name
WHERE user_key <> '' AND trim(new_user, ' ') <> ''
