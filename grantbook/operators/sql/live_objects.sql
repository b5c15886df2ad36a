SELECT o.server_name, o.database_name, o.major_id, s.name AS schema_name, o.name AS object_name
FROM distinct_securables o
JOIN distinct_securables s
  ON s.server_name = o.server_name AND s.database_name = o.database_name AND s.major_id = o.schema_id
WHERE o.kind = 'OBJECT' AND s.kind = 'SCHEMA'
