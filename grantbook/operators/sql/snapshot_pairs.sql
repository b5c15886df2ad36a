SELECT server_name, database_name, previous_snapshot_id, snapshot_id, capture_date
FROM usable_snapshots
WHERE previous_snapshot_id IS NOT NULL
