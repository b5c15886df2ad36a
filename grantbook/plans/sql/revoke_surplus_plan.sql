WITH compared AS (
    SELECT * FROM usable_snapshots JOIN select_databases USING (server_name, database_name) WHERE next_date IS NULL
), held AS (
    SELECT *, 'membership' AS kind, 'G' AS state FROM snapshot_memberships
    UNION ALL BY NAME
    SELECT *, lower(replace(class_desc, '_OR_COLUMN', '')) AS kind FROM snapshot_permissions
), under_both_names AS (
    SELECT * FROM held
    UNION ALL
    SELECT held.* REPLACE (p.name AS user_name)
    FROM held JOIN snapshot_users u USING (snapshot_id, user_name) JOIN compared c USING (snapshot_id)
    JOIN sys_principals p ON p.server_name = c.server_name AND p.database_name = c.database_name AND p.sid = u.sid
), on_record AS (
    SELECT snapshot_id, list(state) AS had,
           to_json([lower(rtrim(text, ' ')) FOR text IN [kind, user_name, role_name, permission_name, schema_name,
                                                         object_name, column_name]]) AS item
    FROM under_both_names GROUP BY snapshot_id, item
), live AS (
    SELECT snapshot_id, server_name, database_name, user_name, role_name, list(coalesce(state, 'G')) AS has,
           to_json([lower(rtrim(text, ' ')) FOR text IN [kind, user_name, role_name, permission_name, schema_name,
                                                         object_name, column_name]]) AS item,
           concat(permission_name,
                  coalesce(format(' ON [{}].[{}]', replace(schema_name, ']', ']]'), replace(object_name, ']', ']]')),
                           format(' ON SCHEMA :: [{}]', replace(schema_name, ']', ']]'))),
                  format(' ([{}])', replace(column_name, ']', ']]'))) AS what
    FROM live_access JOIN compared USING (server_name, database_name)
    GROUP BY snapshot_id, server_name, database_name, user_name, role_name, item, what
), judged AS (
    SELECT *, replace(user_name, ']', ']]') AS who, if('W' IN has, ' CASCADE', '') AS onward,
           CASE WHEN 'D' IN has THEN 'D' WHEN 'W' IN has THEN 'W' WHEN 'G' IN has THEN 'G' ELSE 'R' END AS now,
           CASE WHEN 'D' IN had THEN 'D' WHEN 'W' IN had THEN 'W' WHEN 'G' IN had THEN 'G' ELSE 'R' END AS was
    FROM live LEFT JOIN on_record USING (snapshot_id, item)
), lines AS (
    SELECT DISTINCT server_name, database_name, user_name,
           format('USE [{}]; ', replace(database_name, ']', ']]')) || unnest([
               if(was = 'R', format('ALTER ROLE [{}] DROP MEMBER [{}];', replace(role_name, ']', ']]'), who), NULL),
               if(was = 'R' AND now <> 'R' AND role_name IS NULL,
                  format('REVOKE {} FROM [{}]{};', what, who, onward), NULL),
               if(was = 'G' AND 'W' IN has, format('REVOKE GRANT OPTION FOR {} FROM [{}] CASCADE;', what, who), NULL),
               if(was = 'G' AND now IN ('D', 'R'), format('GRANT {} TO [{}];', what, who), NULL),
               if(was = 'W' AND now <> 'W', format('GRANT {} TO [{}] WITH GRANT OPTION;', what, who), NULL),
               if(was = 'D' AND now <> 'D', format('DENY {} TO [{}]{};', what, who, onward), NULL)]) AS statement
    FROM judged
)
SELECT server_name, database_name,
       row_number() OVER (PARTITION BY server_name, database_name ORDER BY statement) AS seq, user_name, statement
FROM lines
WHERE statement IS NOT NULL
