SELECT snapshot_id, server_name, database_name, capture_date
FROM snapshot_headers
QUALIFY row_number() OVER (PARTITION BY server_name, database_name ORDER BY capture_date DESC, snapshot_id DESC) = 1
