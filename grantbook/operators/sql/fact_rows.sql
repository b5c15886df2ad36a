-- Every row of the five fact tables, with its values as one text.
SELECT snapshot_id, 'snapshot_users' AS table_name,
       json_array(user_name, user_type, user_type_desc, default_schema, login_name, login_type, is_disabled,
                  hex(sid), hex(password_hash))::VARCHAR AS content
FROM snapshot_users
UNION ALL
SELECT snapshot_id, 'snapshot_roles', json_array(role_name, role_type, role_type_desc, default_schema)::VARCHAR
FROM snapshot_roles
UNION ALL
SELECT snapshot_id, 'snapshot_memberships', json_array(role_name, user_name)::VARCHAR FROM snapshot_memberships
UNION ALL
SELECT snapshot_id, 'snapshot_permissions',
       json_array(class_desc, state, state_desc, permission_name, schema_name, object_name, column_name,
                  user_name)::VARCHAR
FROM snapshot_permissions
UNION ALL
SELECT snapshot_id, 'snapshot_server_permissions',
       json_array(permission_name, permission_type_desc, login_name)::VARCHAR
FROM snapshot_server_permissions
