SELECT request_id, r.server_name, coalesce(h.database_name, r.database_name) AS database_name, h.snapshot_id,
       CASE WHEN request_type = 'apply' AND r.destination_database IS NOT NULL THEN r.destination_database
            ELSE coalesce(h.database_name, r.database_name) END AS destination_database,
       if(h.snapshot_id IS NULL, 'no_snapshot', 'ok') AS status
FROM keyed_requests r
LEFT JOIN snapshot_headers h
  ON h.server_name = r.server_name AND lower(rtrim(h.database_name, ' ')) = database_key
 AND (r.snapshot_id IS NULL OR r.snapshot_id = h.snapshot_id)
WHERE request_type IN ('apply', 'restore')
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY capture_date DESC, h.snapshot_id DESC) = 1
