SELECT (SELECT * FROM highest_snapshot_id) + row_number() OVER (ORDER BY server_name, database_name) AS snapshot_id, *
FROM live_fact_counts d
WHERE EXISTS (
    SELECT 1 FROM keyed_requests r
    WHERE request_type = 'snapshot' AND r.server_name = d.server_name
      AND database_key = lower(rtrim(d.database_name, ' ')))
