WITH lines AS (
    SELECT request_id, t.server_name, t.database_name, seq, 'remove' AS phase, statement, status
    FROM emptying_lines JOIN plan_tasks t USING (request_id) WHERE status = 'ok'
    UNION ALL
    SELECT request_id, server_name, database_name, seq, if(section IS NULL, NULL, 'apply'), statement, status
    FROM runnable_task_lines WHERE request_type = 'restore'
)
SELECT * REPLACE (row_number() OVER (PARTITION BY request_id ORDER BY phase = 'apply', seq) AS seq) FROM lines
