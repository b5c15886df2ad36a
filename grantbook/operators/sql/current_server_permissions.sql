WITH seen AS (
    SELECT DISTINCT snapshot_id, server_name, capture_date, login_name, permission_type_desc, permission_name,
           min(capture_date) OVER (PARTITION BY server_name, login_name, permission_type_desc, permission_name)
               AS first_seen
    FROM snapshot_headers JOIN snapshot_server_permissions USING (snapshot_id)
    WHERE database_name = '{Server-Permissions}'
)
SELECT * FROM seen WHERE snapshot_id IN (SELECT snapshot_id FROM current_snapshots)
