WITH items AS (
    SELECT snapshot_id, user_name, [role_name] AS item FROM snapshot_memberships
    UNION
    SELECT snapshot_id, user_name, [class_desc, state, permission_name, schema_name, object_name, column_name]
    FROM current_grants
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY snapshot_id, user_name) AS n
    FROM items
    JOIN current_snapshots USING (snapshot_id)
    SEMI JOIN snapshot_users USING (snapshot_id, user_name)
    QUALIFY n >= 5
)
SELECT a.server_name, a.database_name, a.user_name AS user_a, b.user_name AS user_b, count(*) AS n_shared,
       count(*) / (a.n + b.n - count(*)) AS similarity
FROM sized a JOIN sized b ON a.snapshot_id = b.snapshot_id AND a.item = b.item AND a.user_name < b.user_name
GROUP BY a.server_name, a.database_name, a.user_name, b.user_name, a.n, b.n
HAVING similarity >= 0.8
