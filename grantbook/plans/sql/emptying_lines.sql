WITH steps AS (
    SELECT *, 1 AS part FROM schema_ownership_resets UNION ALL SELECT *, 2 FROM droppable_users
)
SELECT request_id, request_type, s.server_name, s.database_name,
       row_number() OVER (PARTITION BY request_id ORDER BY part, s.database_name, statement) AS seq, statement
FROM keyed_requests r
JOIN steps s ON s.server_name = r.server_name AND lower(rtrim(s.database_name, ' ')) = database_key
WHERE request_type IN ('remove_all_users', 'restore') AND database_key <> ''
