WITH stored AS (
    SELECT snapshot_id, table_name FROM fact_rows UNION ALL SELECT snapshot_id, 'snapshot_headers' FROM snapshot_headers
)
SELECT table_name, count(s.snapshot_id) AS rows_before, count(e.snapshot_id) AS rows_deleted,
       count(s.snapshot_id) - count(e.snapshot_id) AS rows_after
FROM unnest(['snapshot_headers', 'snapshot_users', 'snapshot_roles', 'snapshot_memberships', 'snapshot_permissions',
             'snapshot_server_permissions']) AS tables (table_name)
LEFT JOIN stored s USING (table_name)
LEFT JOIN expired_snapshots e ON e.snapshot_id = s.snapshot_id
GROUP BY table_name
