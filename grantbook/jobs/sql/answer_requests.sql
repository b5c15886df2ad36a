WITH lines AS (
    SELECT request_id, seq, status FROM executable_statements
    UNION ALL SELECT request_id, seq, status FROM clone_plan
    UNION ALL SELECT request_id, seq, status FROM remove_all_users_plan
    UNION ALL SELECT request_id, seq, status FROM remove_login_plan
    UNION ALL SELECT request_id, seq, status FROM restore_plan
)
SELECT request_id, request_type, server_name,
       CASE WHEN request_type NOT IN ('apply', 'clone', 'remove_all_users', 'remove_login', 'restore')
            THEN 'unknown_type'
            WHEN count(seq) = 0 THEN 'nothing_to_do'
            ELSE coalesce(first(status ORDER BY seq) FILTER (status <> 'ok'), 'ok') END AS outcome,
       count(*) FILTER (status = 'ok') AS n_statements, count(*) FILTER (status <> 'ok') AS n_problems
FROM access_requests LEFT JOIN lines USING (request_id)
WHERE request_type <> 'snapshot'
GROUP BY request_id, request_type, server_name
