WITH contents AS (
    SELECT h.*, count(content) AS n_rows,
           coalesce(string_agg(DISTINCT table_name || content, '' ORDER BY table_name || content), '') AS content
    FROM snapshot_headers h LEFT JOIN fact_rows USING (snapshot_id)
    GROUP BY ALL
), compared AS (
    SELECT *, coalesce(content = lag(content) OVER in_time, false) AS is_repeat
    FROM contents
    WINDOW in_time AS (PARTITION BY server_name, database_name ORDER BY capture_date, snapshot_id)
)
SELECT snapshot_id, server_name, database_name, capture_date,
       last_value(if(is_repeat, NULL, snapshot_id) IGNORE NULLS) OVER (
           PARTITION BY server_name, database_name ORDER BY capture_date, snapshot_id) AS same_as_snapshot_id,
       n_rows
FROM compared
QUALIFY is_repeat
