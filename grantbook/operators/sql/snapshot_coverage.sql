-- For the default run time and retention.
WITH captured AS (
    SELECT server_name, database_name, count(*) AS n, max(capture_date) AS last_capture
    FROM snapshot_headers GROUP BY ALL
)
SELECT server_name, database_name, coalesce(n, 0) AS n_snapshots, last_capture,
       CASE WHEN n IS NULL THEN 'never_captured'
            WHEN last_capture < TIMESTAMP '2024-02-01 02:00:00' THEN 'expiring'
            WHEN is_system IS NULL THEN 'not_live'
            WHEN snapshot_id NOT IN (SELECT snapshot_id FROM snapshot_permissions) THEN 'empty'
            WHEN last_capture < TIMESTAMP '2024-04-30 02:00:00' THEN 'stale'
            ELSE 'ok' END AS status
FROM captured
JOIN current_snapshots USING (server_name, database_name)
FULL JOIN select_databases USING (server_name, database_name)
WHERE database_name <> '{Server-Permissions}'
