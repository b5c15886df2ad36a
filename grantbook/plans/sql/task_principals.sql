-- Each accepted task with each row of its principal map.
WITH accepted AS (
    SELECT * FROM plan_tasks WHERE status = 'ok'
), entries AS (
    SELECT request_id, original_user, new_user, default_schema, login_name, login_type FROM parse_user_mappings
    UNION ALL
    SELECT request_id, user_name, new_user, NULL, NULL, nullif(upper(login_type[1]), '')
    FROM access_requests WHERE request_type = 'clone'
), mapped AS (
    SELECT t.*, original_user, new_user,
           coalesce(e.default_schema, (
               SELECT min(u.default_schema) FROM snapshot_users u
               WHERE u.snapshot_id = t.snapshot_id
                 AND lower(rtrim(u.user_name, ' ')) = lower(rtrim(original_user, ' ')))) AS default_schema,
           coalesce(login_name, new_user) AS login_name, coalesce(login_type, 'U') AS login_type, false AS is_role
    FROM accepted t JOIN entries e USING (request_id)
    UNION
    SELECT t.*, user_name, user_name, default_schema, login_name, login_type, false
    FROM accepted t JOIN snapshot_users u USING (snapshot_id)
    WHERE NOT EXISTS (
        SELECT 1 FROM entries e
        WHERE e.request_id = t.request_id AND lower(rtrim(original_user, ' ')) = lower(rtrim(u.user_name, ' ')))
    UNION
    SELECT t.*, role_name, role_name, NULL, NULL, NULL, true FROM accepted t JOIN snapshot_roles USING (snapshot_id)
)
SELECT *, lower(rtrim(original_user, ' ')) AS original_key FROM mapped WHERE user_key IS NULL OR user_key = original_key
