WITH held AS (
    SELECT *, nth - row_number() OVER (
               PARTITION BY server_name, database_name, user_name, class_desc, state, permission_name,
                            schema_name, object_name, column_name
               ORDER BY nth) AS run
    FROM usable_snapshots JOIN distinct_grants USING (snapshot_id)
)
SELECT server_name, database_name, user_name, class_desc, state, permission_name, schema_name, object_name,
       column_name, first(snapshot_id ORDER BY nth) AS first_snapshot_id, min(capture_date) AS valid_from,
       last(next_date ORDER BY nth) AS valid_to, count(*) AS n_snapshots
FROM held
GROUP BY server_name, database_name, user_name, class_desc, state, permission_name, schema_name, object_name,
         column_name, run
