SELECT server_name, database_name, user_name, class_desc, permission_name, schema_name, object_name, column_name,
       CASE WHEN bool_or(state = 'D') THEN 'D' WHEN bool_or(state = 'W') THEN 'W' ELSE 'G' END AS effective_state,
       count(DISTINCT source) AS n_sources, bool_or(source = user_name) AS is_direct
FROM grants_reaching_users
WHERE state IN ('G', 'W', 'D')
GROUP BY ALL
