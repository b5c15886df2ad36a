WITH roles AS (
    SELECT snapshot_id, lower(rtrim(user_name, ' ')) AS user_key, count(DISTINCT role_name) AS n
    FROM snapshot_memberships GROUP BY ALL
), grants AS (
    SELECT snapshot_id, lower(rtrim(user_name, ' ')) AS user_key,
           count(DISTINCT [class_desc, state, permission_name, schema_name, object_name, column_name]) AS n
    FROM snapshot_permissions GROUP BY ALL
)
SELECT snapshot_id, user_key, coalesce(roles.n, 0) AS n_roles, coalesce(grants.n, 0) AS n_grants
FROM roles FULL JOIN grants USING (snapshot_id, user_key)
