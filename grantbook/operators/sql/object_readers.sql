WITH objects AS (
    SELECT server_name, database_name, major_id AS object_id, name AS object_name, schema_id
    FROM distinct_securables WHERE kind = 'OBJECT'
), rules AS (
    SELECT server_name, database_name, grantee_principal_id AS reached, object_id, state
    FROM sys_permissions JOIN objects USING (server_name, database_name)
    WHERE permission_name IN ('SELECT', 'CONTROL')
      AND (class_desc = 'DATABASE' OR (class_desc = 'SCHEMA' AND major_id = schema_id)
           OR (class_desc = 'OBJECT_OR_COLUMN' AND major_id = object_id AND minor_id = 0))
    UNION ALL
    SELECT server_name, database_name, principal_id, object_id, if(name = 'db_denydatareader', 'D', 'G')
    FROM sys_principals JOIN objects USING (server_name, database_name)
    WHERE name IN ('db_owner', 'db_datareader', 'db_denydatareader')
), starts AS (
    SELECT server_name, database_name, principal_id AS user_id, unnest([principal_id, 0]) AS principal_id
    FROM sys_principals
    WHERE type IN ('S', 'U', 'G') AND sys_principals.principal_id >= 5
), pairs AS (
    SELECT server_name, database_name, object_id, user_id, bool_or(state IN ('G', 'W')) AS is_allowed,
           bool_or(state = 'D') AS is_denied
    FROM starts
    JOIN live_role_paths USING (server_name, database_name, principal_id)
    JOIN rules USING (server_name, database_name, reached)
    GROUP BY ALL
)
SELECT server_name, database_name, object_id, object_name,
       count(*) FILTER (is_allowed AND NOT is_denied) AS n_readers,
       count(*) FILTER (is_allowed AND is_denied) AS n_blocked
FROM objects LEFT JOIN pairs USING (server_name, database_name, object_id)
GROUP BY ALL
