WITH worded AS (
    SELECT *, if(state = 'W', 'GRANT', state_desc) AS verb, if(state = 'W', ' (WITH GRANT OPTION)', '') AS suffix
    FROM snapshot_permissions
), lines (snapshot_id, user_name, perm_type, perm) AS (
    SELECT snapshot_id, user_name, 'User-Login Mapping', ' FROM LOGIN ' || login_name FROM snapshot_users
    UNION
    SELECT snapshot_id, role_name, if(role_type = 'R', 'Database Role', ' Application Role'), NULL FROM snapshot_roles
    UNION
    SELECT snapshot_id, user_name, 'Role Memberships', role_name FROM snapshot_memberships
    UNION
    SELECT snapshot_id, user_name, 'Object Permission',
           format('{} {} ON [{}].[{}] TO [{}]{}', verb, permission_name, schema_name, object_name, user_name, suffix)
    FROM worded WHERE class_desc = 'OBJECT_OR_COLUMN'
    UNION
    SELECT snapshot_id, user_name, 'Schema Permission',
           format('{} {} ON [{}] TO [{}]{}', verb, permission_name, schema_name, user_name, suffix)
    FROM worded WHERE class_desc = 'SCHEMA'
    UNION
    SELECT snapshot_id, user_name, 'Database Permission', state_desc || ' ' || permission_name
    FROM worded WHERE class_desc = 'DATABASE'
)
SELECT snapshot_id, capture_date, server_name, database_name, user_name, perm_type, perm
FROM current_snapshots JOIN lines USING (snapshot_id)
