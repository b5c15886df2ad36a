SELECT DISTINCT request_id, c.server_name, c.database_name, u.user_name, u.login_name, capture_date,
       (epoch_us(capture_date) - epoch_us(requested_at)) // 86400000000 AS days_open
FROM keyed_requests r
JOIN current_snapshots c ON c.server_name = r.server_name AND capture_date > requested_at
JOIN snapshot_users u ON u.snapshot_id = c.snapshot_id
WHERE request_type = 'remove_login' AND user_key IN (lower(rtrim(u.user_name, ' ')), lower(rtrim(u.login_name, ' ')))
