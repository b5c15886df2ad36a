SELECT CASE grouping(server_name, database_name) WHEN 0 THEN 'database' WHEN 1 THEN 'server' ELSE 'fleet' END
           AS level,
       server_name, database_name, count(*) AS n_grants, count(*) FILTER (state = 'D') AS n_denies,
       count(*) FILTER (state = 'W') AS n_grantable, count(DISTINCT user_name) AS n_grantees
FROM current_grants
GROUP BY ROLLUP (server_name, database_name)
