-- Every line of every task's readable plan; seq counts the lines of a request.
WITH sections AS (
    SELECT unnest(names) AS section, generate_subscripts(names, 1) AS place
    FROM (SELECT ['HEADER', 'LOGINS', 'REPAIR USERS', 'USERS', 'ROLES', 'ROLE ASSIGNMENTS', 'OBJECT PERMISSIONS',
                  'SCHEMA PERMISSIONS', 'DATABASE PERMISSIONS'] AS names)
), accepted AS (
    SELECT * FROM plan_tasks WHERE status = 'ok'
), lines AS (
    SELECT request_id, snapshot_id, section, part, statement FROM task_statements
    UNION ALL
    SELECT request_id, snapshot_id, 'HEADER', unnest([1, 2, 3, 4, 5]),
           unnest(['-- Database: ' || source_database, '-- Snapshot ID: ' || snapshot_id, '',
                   'USE [' || replace(database_name, ']', ']]') || '];', ''])
    FROM accepted
    UNION ALL
    SELECT request_id, snapshot_id, section, 0, '-- ### ' || section || ' ###' FROM accepted, sections WHERE place > 1
    UNION ALL
    SELECT request_id, snapshot_id, section, 9, '' FROM accepted, sections WHERE place BETWEEN 2 AND 8
)
SELECT request_id, request_type, server_name, database_name,
       row_number() OVER (PARTITION BY request_id ORDER BY database_name, place, part, statement NULLS LAST) AS seq,
       section, part, statement, if(statement IS NULL, 'missing_credential', 'ok') AS status
FROM lines JOIN accepted USING (request_id, snapshot_id) JOIN sections USING (section)
UNION ALL
SELECT request_id, request_type, server_name, database_name, 1, NULL, NULL, NULL, status
FROM plan_tasks WHERE status <> 'ok'
