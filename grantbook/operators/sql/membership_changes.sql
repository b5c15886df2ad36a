WITH later AS (
    SELECT p.*, user_name, role_name FROM snapshot_pairs p JOIN snapshot_memberships m ON m.snapshot_id = p.snapshot_id
), earlier AS (
    SELECT p.*, user_name, role_name
    FROM snapshot_pairs p JOIN snapshot_memberships m ON m.snapshot_id = p.previous_snapshot_id
), changes AS (
    SELECT *, 'added' AS change FROM (SELECT * FROM later EXCEPT SELECT * FROM earlier)
    UNION ALL
    SELECT *, 'removed' FROM (SELECT * FROM earlier EXCEPT SELECT * FROM later)
)
SELECT server_name, database_name, previous_snapshot_id, snapshot_id, capture_date, change, user_name, role_name
FROM changes
