-- Each current grant with each user for whom it counts; source is its grantee.
WITH users AS (
    SELECT DISTINCT server_name, database_name, user_name FROM current_snapshots JOIN snapshot_users USING (snapshot_id)
), sources AS (
    SELECT *, user_name AS source FROM users
    UNION
    SELECT *, 'public' FROM users
    UNION
    SELECT users.*, role_name FROM users JOIN effective_role_memberships USING (server_name, database_name, user_name)
)
SELECT s.*, class_desc, state, permission_name, schema_name, object_name, column_name
FROM sources s
JOIN current_grants g ON g.server_name = s.server_name AND g.database_name = s.database_name AND g.user_name = s.source
