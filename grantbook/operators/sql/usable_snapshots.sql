SELECT *, row_number() OVER in_time AS nth, lag(snapshot_id) OVER in_time AS previous_snapshot_id,
       lead(snapshot_id) OVER in_time AS next_snapshot_id, lead(capture_date) OVER in_time AS next_date
FROM snapshot_headers
WHERE snapshot_id IN (SELECT snapshot_id FROM snapshot_permissions)
WINDOW in_time AS (PARTITION BY server_name, database_name ORDER BY capture_date, snapshot_id)
