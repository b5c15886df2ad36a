SELECT request_id, snapshot_id, original_user, new_user, default_schema, login_name, login_type, is_role
FROM task_principals
WHERE request_type = 'apply'
