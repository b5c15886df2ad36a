WITH counted AS (
    SELECT server_name, database_name, previous_snapshot_id, snapshot_id, capture_date, user_name, change,
           count(class_desc) AS n_grants, count(role_name) AS n_roles
    FROM (SELECT * FROM snapshot_changes UNION ALL BY NAME SELECT * FROM membership_changes)
    GROUP BY ALL
), scripted AS (
    SELECT request_id, lower(rtrim(destination_database, ' ')) AS destination_key,
           list(lower(rtrim(new_user, ' '))) AS new_users
    FROM resolve_snapshot JOIN resolve_principal_map USING (request_id)
    GROUP BY ALL
), explained AS (
    SELECT c.snapshot_id, c.user_name, change, count(*) AS n,
           first(request_id ORDER BY requested_at DESC, request_id DESC) AS request_id
    FROM counted c
    JOIN snapshot_headers earlier ON earlier.snapshot_id = c.previous_snapshot_id
    JOIN keyed_requests r
      ON r.server_name = c.server_name AND requested_at > earlier.capture_date AND requested_at <= c.capture_date
    LEFT JOIN scripted USING (request_id)
    WHERE CASE request_type
        WHEN 'restore' THEN database_key = lower(rtrim(c.database_name, ' '))
        WHEN 'remove_all_users' THEN change = 'removed' AND database_key = lower(rtrim(c.database_name, ' '))
        WHEN 'remove_login' THEN change = 'removed' AND user_key = lower(rtrim(c.user_name, ' '))
        WHEN 'clone' THEN change = 'added' AND lower(rtrim(new_user, ' ')) = lower(rtrim(c.user_name, ' '))
        WHEN 'apply' THEN change = 'added' AND destination_key = lower(rtrim(c.database_name, ' '))
                          AND list_contains(new_users, lower(rtrim(c.user_name, ' '))) END
    GROUP BY ALL
)
SELECT server_name, database_name, snapshot_id, capture_date, user_name, change, n_grants, n_roles,
       coalesce(n, 0) AS n_requests, request_id
FROM counted LEFT JOIN explained USING (snapshot_id, user_name, change)
