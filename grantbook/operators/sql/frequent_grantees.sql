SELECT user_name, count(*) AS n_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM snapshot_permissions
GROUP BY user_name
QUALIFY 100 * n_rows >= total_rows
