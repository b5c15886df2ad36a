WITH later AS (
    SELECT p.*, g.* EXCLUDE (snapshot_id) FROM snapshot_pairs p JOIN distinct_grants g ON g.snapshot_id = p.snapshot_id
), earlier AS (
    SELECT p.*, g.* EXCLUDE (snapshot_id)
    FROM snapshot_pairs p JOIN distinct_grants g ON g.snapshot_id = p.previous_snapshot_id
), changes AS (
    SELECT *, 'added' AS change FROM (SELECT * FROM later EXCEPT SELECT * FROM earlier)
    UNION ALL
    SELECT *, 'removed' FROM (SELECT * FROM earlier EXCEPT SELECT * FROM later)
)
SELECT server_name, database_name, previous_snapshot_id, snapshot_id, capture_date, change, user_name, class_desc,
       state, permission_name, schema_name, object_name, column_name
FROM changes
