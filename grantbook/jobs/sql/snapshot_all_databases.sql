SELECT (SELECT * FROM highest_snapshot_id) + row_number() OVER (ORDER BY server_name, database_name) AS snapshot_id, *
FROM live_fact_counts SEMI JOIN select_databases USING (server_name, database_name)
