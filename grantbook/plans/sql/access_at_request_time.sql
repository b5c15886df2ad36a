WITH in_force AS (
    SELECT request_id, user_key, h.*
    FROM keyed_requests r JOIN snapshot_headers h ON h.server_name = r.server_name AND capture_date <= requested_at
    WHERE request_type IN ('clone', 'remove_login')
    QUALIFY row_number() OVER (
        PARTITION BY request_id, h.database_name ORDER BY capture_date DESC, h.snapshot_id DESC) = 1
)
SELECT request_id, server_name, database_name, snapshot_id, capture_date, n_roles, n_grants
FROM in_force JOIN holdings_by_key USING (snapshot_id, user_key)
