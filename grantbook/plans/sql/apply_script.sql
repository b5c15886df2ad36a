SELECT request_id, server_name, database_name, string_agg(statement, chr(13) || chr(10) ORDER BY seq) AS script,
       count(*) FILTER (status <> 'ok') AS n_problems
FROM apply_plan
GROUP BY ALL
