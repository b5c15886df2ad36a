WITH accounts AS (
    SELECT snapshot_id, server_name, user_name, lower(rtrim(login_name, ' ')) AS login_key,
           bool_or(is_disabled) AS is_disabled
    FROM snapshot_users JOIN current_snapshots USING (snapshot_id) GROUP BY ALL
), roles AS (
    SELECT snapshot_id, user_name, count(DISTINCT role_name) AS n FROM snapshot_memberships GROUP BY ALL
), grants AS (
    SELECT snapshot_id, user_name, count(*) AS n FROM current_grants GROUP BY ALL
)
SELECT login_key, count(DISTINCT server_name) AS n_servers, count(DISTINCT snapshot_id) AS n_databases,
       count(*) FILTER (is_disabled) AS n_disabled, coalesce(sum(roles.n), 0)::BIGINT AS n_roles,
       coalesce(sum(grants.n), 0)::BIGINT AS n_grants
FROM accounts
LEFT JOIN roles USING (snapshot_id, user_name)
LEFT JOIN grants USING (snapshot_id, user_name)
GROUP BY login_key
