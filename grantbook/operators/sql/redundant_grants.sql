SELECT server_name, database_name, user_name, class_desc, permission_name, schema_name, object_name, column_name,
       min(source) FILTER (source <> user_name) AS covered_by,
       count(DISTINCT source) FILTER (source <> user_name) AS n_covers
FROM grants_reaching_users
WHERE state IN ('G', 'W')
GROUP BY ALL
HAVING bool_or(source = user_name AND state = 'G') AND n_covers > 0
