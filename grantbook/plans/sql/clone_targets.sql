WITH latest AS (
    SELECT * FROM snapshot_headers
    QUALIFY capture_date = max(capture_date) OVER (PARTITION BY server_name, database_name)
)
SELECT DISTINCT request_id, h.*
FROM latest h
JOIN snapshot_memberships m USING (snapshot_id)
JOIN sys_databases d ON d.server_name = h.server_name AND d.name = h.database_name AND d.state_desc = 'ONLINE'
JOIN keyed_requests r ON r.server_name = h.server_name AND r.user_key = lower(rtrim(m.user_name, ' '))
WHERE request_type = 'clone'
