SELECT snapshot_id, table_name, 'no_header' AS problem, count(*) AS n_rows
FROM fact_rows ANTI JOIN snapshot_headers USING (snapshot_id) GROUP BY ALL
UNION ALL
SELECT snapshot_id, 'snapshot_headers', 'no_facts', 1 FROM snapshot_headers ANTI JOIN fact_rows USING (snapshot_id)
UNION ALL
SELECT snapshot_id, 'snapshot_permissions', 'missing_name', count(*)
FROM snapshot_permissions
WHERE (class_desc = 'SCHEMA' AND schema_name IS NULL)
   OR (class_desc = 'OBJECT_OR_COLUMN' AND schema_name || object_name IS NULL)
GROUP BY ALL
UNION ALL
SELECT snapshot_id, 'snapshot_permissions', 'bad_state', count(*)
FROM snapshot_permissions WHERE state NOT IN ('G', 'W', 'D', 'R') GROUP BY ALL
